"""Seller health: delivery and review metrics, a weighted score, and its recent trend.

All metrics derive from a few counters per seller and order. The counters are additive, so all-time,
recent and month-end figures share one definition, and partial aggregation reduces a very large
seller to one row per task before the shuffle by seller.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import first_match
from marketlens.functions.rounding import (
    to_scaled_integer,
    rounded_quotient,
    percent,
    ratio,
)
from marketlens.functions.times import days_interval, month_start, whole_days_between
from marketlens.operators.joins import join_summary
from marketlens.operators.rows import union_all, with_pushdown_barrier
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.facts import is_delivered, is_valid_review
from marketlens.storage.scratch import materialize

TIERS = ("excellent", "good", "at_risk", "critical")
TRENDS = ("declining", "inactive", "stable")

# Messages for the seller outreach team, in descending order of priority.
INTERVENTION_REASONS = (
    "No orders in past 90 days — possible churn",
    "Critical score and dropping — immediate outreach required",
    "At-risk score and worsening — schedule check-in",
    "Critical score — performance review needed",
    "At-risk score — monitor closely",
)

COUNT_COLUMNS = (
    "total_orders",
    "delivered_orders",
    "cancelled_orders",
    "late_orders",
    "scores",
    "score_sum",
)
ALL_TIME, RECENT = "", "recent_"
MAX_REVIEW_SCORE = 5


@dataclass(frozen=True)
class HealthPolicy:
    """Weights and thresholds for seller scoring. Weights are points out of a maximum of 100."""

    review_weight: int = 40
    on_time_weight: int = 35
    delivery_weight: int = 25
    neutral_review: float = 3.0
    excellent_from: float = 80
    good_from: float = 60
    at_risk_from: float = 40
    recent_days: int = 90
    declining_drop: float = 10
    cancelled_statuses: tuple[str, ...] = ("canceled", "unavailable")


DEFAULT_POLICY = HealthPolicy()


def seller_orders(
    fact_df: DataFrame,
    reviews: DataFrame | None,
    policy: HealthPolicy = DEFAULT_POLICY,
    even: bool = False,
) -> DataFrame:
    """Return order and review counters, one row per seller, order and purchase time.

    Each distinct score among an order's valid reviews is attributed to every seller on the order.
    Without ``reviews`` both review counters are zero. Items with a null seller are retained. Set
    ``even`` if order ids are not skewed, so that all steps reuse one shuffle of each table.
    """
    grain = ["seller_id", "order_id", PURCHASED_AT]
    outcomes_df = fact_df.select(*grain, "order_status", "is_late")
    if even and reviews is not None:
        return _seller_orders_from_sets(outcomes_df, grain, reviews, policy)
    is_cancelled = F.col("order_status").isin(*policy.cancelled_statuses)
    orders_df = (
        outcomes_df.distinct()
        .groupBy(*grain)
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_delivered()).alias("delivered_orders"),
            F.count_if(is_cancelled).alias("cancelled_orders"),
            F.count_if(is_delivered() & F.col("is_late")).alias("late_orders"),
        )
    )
    if reviews is None:
        return orders_df.withColumns({"scores": F.lit(0), "score_sum": F.lit(0)})

    scores_df = _get_latest_review_dates(reviews)
    join_condition = (F.col("order_id") == F.col("reviewed_order")) & is_valid_review(
        "last_given"
    )
    return (
        join_summary(orders_df, scores_df, join_condition, "left")
        .groupBy(*orders_df.columns)
        .agg(
            F.count("review_score").alias("scores"),
            F.sum("review_score").alias("score_sum"),
        )
    )


def seller_measures(
    orders_df: DataFrame, as_of: Column, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return all-time and ``recent_`` counters, rates and mean review score for each seller."""
    is_recent = whole_days_between(F.col(PURCHASED_AT), as_of) <= policy.recent_days
    counts_df = (
        orders_df.filter(F.col("seller_id").isNotNull())
        .withColumn("is_recent", is_recent)
        .groupBy("seller_id")
        .agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            *[
                F.sum(F.when(F.col("is_recent"), F.col(name))).alias(RECENT + name)
                for name in COUNT_COLUMNS
            ],
        )
    )
    return _with_rates(counts_df)


def compute_delivery_metrics(measures_df: DataFrame) -> DataFrame:
    """Return order counts and rates per seller. Recent metrics are null without recent orders."""
    return measures_df.select(
        "seller_id",
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "late_orders",
        "delivery_rate_pct",
        "on_time_rate_pct",
        "recent_total_orders",
        "recent_delivery_rate_pct",
        "recent_on_time_rate_pct",
    )


def compute_review_scores(measures_df: DataFrame) -> DataFrame:
    """Return the count and mean of attributed scores for each seller with a valid review."""
    return measures_df.filter(F.col("scores") > 0).select(
        "seller_id",
        "scores",
        "avg_review_score",
        F.coalesce("recent_scores", F.lit(0)).alias("recent_scores"),
        "recent_avg_review_score",
    )


def seller_health(
    measures_df: DataFrame, sellers_df: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the score, tier, trend and intervention reason, if any, for each seller with a sale.

    State and city are null for sellers who have left. An inactive seller's recent score is not
    null: it consists only of the points for a neutral review.
    """
    tier = F.col("health_tier")
    trend = F.col("trend_status")
    conditions = (
        trend == "inactive",
        (trend == "declining") & (tier == "critical"),
        (trend == "declining") & (tier == "at_risk"),
        tier == "critical",
        tier == "at_risk",
    )
    reason = first_match(dict(zip(INTERVENTION_REASONS, conditions, strict=True)))
    locations_df = sellers_df.select("seller_id", "state", "city")
    return (
        _with_health_scores(measures_df, policy)
        .join(locations_df, "seller_id", "left")
        .select(
            "seller_id",
            "state",
            "city",
            "total_orders",
            "delivered_orders",
            "cancelled_orders",
            "late_orders",
            "delivery_rate_pct",
            "on_time_rate_pct",
            _review_score_or_default(ALL_TIME, policy).alias("avg_review_score"),
            "health_score",
            "health_tier",
            "recent_total_orders",
            "recent_health_score",
            "score_delta",
            "trend_status",
            reason.alias("intervention_reason"),
        )
    )


def backfill_seller_health(
    orders_df: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return a month-end health snapshot per seller and trading month, from their first sale on.

    ``as_of`` is the first day of the following month. To avoid rescoring the orders for each month,
    each order increments the counters at one ``as_of`` and decrements the recent counters at
    another, and the snapshots are cumulative sums of these deltas. A seller's window partition
    holds only a few rows per month, regardless of order volume.
    """
    purchased_at = F.col(PURCHASED_AT)
    recent_until = (
        purchased_at
        + days_interval(policy.recent_days + 1)
        - F.expr("INTERVAL 1 MICROSECOND")
    )
    intervals_df = materialize(
        orders_df.filter(purchased_at.isNotNull())
        .groupBy(
            "seller_id",
            _next_month_start(purchased_at).alias("enters"),
            _next_month_start(recent_until).alias("leaves"),
        )
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    month_ends = intervals_df.agg(F.collect_set("enters")).scalar()
    intervals_df = intervals_df.filter(F.col("seller_id").isNotNull())

    increments = [F.col(name).alias(RECENT + name) for name in COUNT_COLUMNS]
    decrements = [(-F.col(name)).alias(RECENT + name) for name in COUNT_COLUMNS]
    snapshot_dates_df = (
        intervals_df.groupBy("seller_id")
        .agg(F.min("enters").alias("first_as_of"))
        .withColumn("month_ends", month_ends)
        .withColumn("as_of", F.explode("month_ends"))
        .filter(F.col("as_of") >= F.col("first_as_of"))
    )
    timeline_df = union_all(
        [
            intervals_df.select(
                "seller_id", F.col("enters").alias("as_of"), *COUNT_COLUMNS, *increments
            ),
            intervals_df.select(
                "seller_id", F.col("leaves").alias("as_of"), *decrements
            ),
            snapshot_dates_df.select(
                "seller_id", "as_of", F.lit(True).alias("is_reading")
            ),
        ]
    )

    cumulative_window = Window.partitionBy("seller_id").orderBy("as_of")
    counter_cols = [
        period + name for period in (ALL_TIME, RECENT) for name in COUNT_COLUMNS
    ]
    counts_df = (
        timeline_df.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in counter_cols}
        )
        .filter("is_reading")
        .withColumn("recent_total_orders", F.nullifzero("recent_total_orders"))
    )
    return _with_health_scores(_with_rates(counts_df), policy).select(
        "as_of",
        "seller_id",
        "total_orders",
        "recent_total_orders",
        "health_score",
        "recent_health_score",
        "health_tier",
        "trend_status",
    )


def _seller_orders_from_sets(
    outcomes_df: DataFrame, grain: list[str], reviews: DataFrame, policy: HealthPolicy
) -> DataFrame:
    """Compute ``seller_orders`` by collecting each order's few distinct outcomes and scores.

    This uses a single aggregation because chained aggregations with no shuffle between them would
    all hold their hash tables in the same task.
    """
    join_condition = (F.col("order_id") == F.col("reviewed_order")) & is_valid_review(
        "last_given"
    )
    order_sets_df = (
        outcomes_df.join(
            _get_latest_review_dates(reviews.repartition("order_id")),
            join_condition,
            "left",
        )
        .groupBy(*grain)
        .agg(
            F.collect_set(F.struct("order_status", "is_late")).alias("outcomes"),
            F.collect_set("review_score").alias("given"),
        )
    )

    def count_elements(values: Column | str) -> Column:
        return F.size(values).cast("bigint")

    delivered = F.filter(
        "outcomes", lambda outcome: outcome["order_status"] == "delivered"
    )
    cancelled = F.filter(
        "outcomes.order_status", lambda status: status.isin(*policy.cancelled_statuses)
    )
    score_sum = F.aggregate(
        "given", F.lit(0).cast("bigint"), lambda acc, score: acc + score
    )
    return order_sets_df.select(
        *grain,
        count_elements("outcomes").alias("total_orders"),
        count_elements(delivered).alias("delivered_orders"),
        count_elements(cancelled).alias("cancelled_orders"),
        count_elements(F.filter(delivered, lambda outcome: outcome["is_late"])).alias(
            "late_orders"
        ),
        count_elements("given").alias("scores"),
        F.when(count_elements("given") > 0, score_sum).alias("score_sum"),
    )


def _get_latest_review_dates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(
        F.col("order_id").alias("reviewed_order"), "review_score"
    ).agg(F.max("review_creation_date").alias("last_given"))


def _next_month_start(timestamp: Column) -> Column:
    return F.add_months(month_start(timestamp), 1)


def _with_rates(counts_df: DataFrame) -> DataFrame:
    rates = {}
    for period in (ALL_TIME, RECENT):
        total, delivered, _, late, score_count, score_sum = (
            F.col(period + name) for name in COUNT_COLUMNS
        )
        rates[period + "delivery_rate_pct"] = percent(delivered, total)
        rates[period + "on_time_rate_pct"] = percent(delivered - late, delivered)
        rates[period + "avg_review_score"] = ratio(score_sum, score_count, 2)
    return counts_df.withColumns(rates)


def _review_score_or_default(period: str, policy: HealthPolicy) -> Column:
    return F.coalesce(period + "avg_review_score", F.lit(policy.neutral_review))


def _score_in_tenths(period: str, policy: HealthPolicy) -> Column:
    """Return the weighted score in tenths of a point, from rounded inputs scaled to 0-1000."""

    def scale_rate(name: str) -> Column:
        return F.coalesce(to_scaled_integer(period + name, 1), F.lit(0))

    scaled_review = to_scaled_integer(_review_score_or_default(period, policy), 2) * (
        10 // MAX_REVIEW_SCORE
    )
    weighted_sum = (
        scaled_review * policy.review_weight
        + scale_rate("on_time_rate_pct") * policy.on_time_weight
        + scale_rate("delivery_rate_pct") * policy.delivery_weight
    )
    return rounded_quotient(weighted_sum, 100)


def _with_health_scores(measures_df: DataFrame, policy: HealthPolicy) -> DataFrame:
    score_cols = {
        period + "tenths": _score_in_tenths(period, policy)
        for period in (ALL_TIME, RECENT)
    }
    scored_df = with_pushdown_barrier(measures_df, score_cols)
    score = F.col("tenths") / 10
    delta = (F.col("recent_tenths") - F.col("tenths")) / 10
    tier_conditions = {
        "excellent": score >= policy.excellent_from,
        "good": score >= policy.good_from,
        "at_risk": score >= policy.at_risk_from,
    }
    trend_conditions = {
        "inactive": F.col("recent_total_orders").isNull(),
        "declining": delta < -policy.declining_drop,
    }
    return scored_df.withColumns(
        {
            "health_score": score,
            "health_tier": first_match(tier_conditions, "critical"),
            "recent_health_score": F.col("recent_tenths") / 10,
            "score_delta": delta,
            "trend_status": first_match(trend_conditions, "stable"),
        }
    )
