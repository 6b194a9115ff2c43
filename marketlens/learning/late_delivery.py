"""Predict whether an order will be delivered late, using features known at purchase time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import great_circle_km, geo_point
from marketlens.functions.times import days_interval, month_start
from marketlens.learning.classifier import TEST, TRAIN, FeatureSpec, fit_and_score
from marketlens.operators.joins import join_summary
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.dimensions import with_coordinates
from marketlens.star.facts import is_delivered
from marketlens.storage.scratch import materialize

# Orders older than this many days form the training set.
TRAIN_DAYS = 180

# Pseudo-counts that smooth each seller's late rate, so that one late order does not dominate it.
PRIOR_LATE, PRIOR_ORDERS = 1, 15

# The distance feature is roughly linear up to this value and logarithmic beyond it, so that
# outlier coordinates cannot dominate the fit.
TYPICAL_ROUTE_KM = 1000

FEATURES = FeatureSpec(
    numbers=(
        "distance",
        "log_promised_days",
        "seller_lateness",
        "log_sellers",
        "log_items",
    ),
    labels=("has_distance", "has_promise", "crosses_states", "state"),
)


def predict_lateness(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return each delivered order's ``is_late`` label and predicted probability at purchase time."""
    predictions = fit_and_score(examples, "is_late", FEATURES, model_dir)
    return predictions.select("order_id", "split", "is_late", "probability")


def build_order_examples(
    orders: DataFrame,
    order_items: DataFrame,
    sellers: DataFrame,
    zip_centroids: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Build one row per delivered order: split, label, and route, promised-date and seller features.

    ``sellers`` is the seller dimension. The slowest shipment determines when an order is complete,
    so the features use the maximum distance and lateness across the order's sellers.
    """
    is_training = as_of - F.col(PURCHASED_AT) > days_interval(TRAIN_DAYS)
    order_details = with_coordinates(orders, zip_centroids).select(
        "order_id",
        "is_late",
        "state",
        geo_point().alias("destination"),
        month_start(PURCHASED_AT).alias("month"),
        F.when(is_training, TRAIN).otherwise(TEST).alias("split"),
    )
    per_order_seller = order_items.filter(is_delivered()).groupBy(
        "order_id", "seller_id"
    )
    per_order_seller = per_order_seller.agg(
        F.count("*").alias("items"),
        F.max("estimated_delivery_days").alias("promised_days"),
    )
    shipments = materialize(join_summary(per_order_seller, order_details, "order_id"))

    origins = sellers.select(
        "seller_id", F.col("state").alias("home"), geo_point().alias("origin")
    )
    routes = join_summary(shipments, origins, "seller_id", "left")
    per_order = (
        join_summary(
            routes, _compute_seller_lateness(shipments), ["seller_id", "month"], "left"
        )
        .groupBy("order_id", "split", "is_late", "state", "month")
        .agg(
            F.max(great_circle_km(F.col("origin"), F.col("destination"))).alias("km"),
            F.bool_or(F.col("home") != F.col("state")).alias("crosses_states"),
            F.max("promised_days").alias("promised_days"),
            F.max("lateness").alias("seller_lateness"),
            F.log(F.count("*")).alias("log_sellers"),
            F.log(F.sum("items")).alias("log_items"),
        )
    )
    distance_km = F.col("km")
    promised_days = F.col("promised_days")
    return per_order.withColumns(
        {
            "distance": F.log1p(distance_km / TYPICAL_ROUTE_KM),
            "has_distance": distance_km.isNotNull(),
            "log_promised_days": F.signum(promised_days)
            * F.log1p(F.abs(promised_days)),
            "has_promise": promised_days.isNotNull(),
        }
    ).select("order_id", "split", "is_late", *FEATURES.columns)


def _compute_seller_lateness(shipments: DataFrame) -> DataFrame:
    """Compute lateness per seller and month from the training orders of earlier months.

    Lateness is the log ratio of the smoothed late rate to the prior rate, so 0 matches the prior.
    The order's own month is excluded to prevent target leakage.
    """
    is_training = F.col("split") == TRAIN
    monthly_counts = shipments.groupBy("seller_id", "month").agg(
        F.count_if(is_training).alias("orders"),
        F.count_if(is_training & F.col("is_late")).alias("late"),
    )
    cumulative_window = Window.partitionBy("seller_id").orderBy("month")
    late_count, order_count = (
        F.sum(name).over(cumulative_window) - F.col(name) for name in ("late", "orders")
    )
    lateness = F.log((late_count / PRIOR_LATE + 1) / (order_count / PRIOR_ORDERS + 1))
    return monthly_counts.select("seller_id", "month", lateness.alias("lateness"))
