"""Predict seller churn from the frequency and recency of each seller's past orders.

Order status and delivery data are excluded: the tables hold their current values, not their values
as of a cutoff, so using them would leak future information.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.times import hours_between
from marketlens.learning.classifier import TEST, TRAIN, FeatureSpec, fit_and_score
from marketlens.star.columns import PURCHASED_AT

# Time is bucketed into steps. Activity and churn are measured over a three-step (90-day) horizon.
STEP_DAYS, HORIZON = 30, 3

FEATURES = FeatureSpec(
    numbers=(
        "log_recent_orders",
        "log_latest_orders",
        "log_earlier_orders",
        "idle",
        "log_tenure",
    )
)


def predict_churn(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return the churn label and predicted probability of each seller active at the last cutoff."""
    predictions = fit_and_score(examples, "went_inactive", FEATURES, model_dir)
    return predictions.filter(F.col("split") == TEST).select(
        "seller_id", "recent_orders", "went_inactive", "probability"
    )


def build_seller_examples(order_items: DataFrame, as_of: Column) -> DataFrame:
    """Build one row of features and label per seller and cutoff at which the seller was active.

    Cutoff 0 is one horizon before ``as_of`` and provides the ``test`` rows. Earlier cutoffs whose
    labels were known by then provide the ``train`` rows. Orders are pre-aggregated by step, so a
    seller's window partition holds only a few rows per step, regardless of order volume.
    """
    time_in_steps = (
        hours_between(as_of, F.col(PURCHASED_AT)) / (24 * STEP_DAYS) + HORIZON
    )
    purchases = order_items.select(
        "seller_id", "order_id", time_in_steps.alias("time")
    ).dropna()
    activity = _aggregate_seller_activity(purchases)

    seller_window = Window.partitionBy("seller_id").orderBy("cutoff")

    def over_range(aggregate: Column, start: int, end: int) -> Column:
        return aggregate.over(seller_window.rangeBetween(start, end))

    earlier_orders = F.coalesce(
        over_range(F.max("recent_orders"), -HORIZON, -HORIZON), F.lit(0)
    )
    cutoff = F.col("cutoff")
    examples = activity.select(
        "seller_id",
        "recent_orders",
        F.when(cutoff == 0, TEST).when(cutoff <= -HORIZON, TRAIN).alias("split"),
        (~over_range(F.max("sold_next_step"), 0, HORIZON - 1)).alias("went_inactive"),
        F.log("recent_orders").alias("log_recent_orders"),
        F.log1p("latest_orders").alias("log_latest_orders"),
        F.log1p(earlier_orders).alias("log_earlier_orders"),
        "idle",
        F.log1p(cutoff - F.min("cutoff").over(seller_window)).alias("log_tenure"),
    )
    return examples.filter(F.col("split").isNotNull() & (F.col("recent_orders") > 0))


def _aggregate_seller_activity(purchases: DataFrame) -> DataFrame:
    """Count recent distinct orders per seller and cutoff, and flag any sale in the following step.

    A purchase counts as recent at the next three cutoffs and sets ``sold_next_step`` at the cutoff
    that starts its step. Orders are aggregated before the explode, so no task holds four copies of
    each order.
    """
    step, cutoff = F.col("step"), F.col("cutoff")
    latest_time = F.max("time").alias("time")
    orders = purchases.groupBy(
        "seller_id", "order_id", F.floor("time").alias("step")
    ).agg(latest_time)
    # If an order's rows fall in different steps, the later step supersedes to avoid double counting.
    next_step = F.lead(step).over(
        Window.partitionBy("order_id", "seller_id").orderBy(step)
    )
    cutoff_ranges = (
        orders.withColumn("last_cutoff", F.least(step + HORIZON, next_step))
        .groupBy("seller_id", step, "last_cutoff")
        .agg(F.count("*").alias("orders"), latest_time)
    )

    def sum_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    return (
        cutoff_ranges.withColumn("cutoff", F.explode(F.sequence(step, "last_cutoff")))
        .groupBy("seller_id", cutoff)
        .agg(
            sum_orders_if(cutoff > step).alias("recent_orders"),
            sum_orders_if(cutoff == step + 1).alias("latest_orders"),
            F.min(F.when(cutoff > step, cutoff - F.col("time"))).alias("idle"),
            F.bool_or(cutoff == step).alias("sold_next_step"),
        )
    )
