"""Recency, frequency and monetary (RFM) scores, segments and campaigns for each customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import first_match, lookup_label
from marketlens.functions.rounding import ratio
from marketlens.functions.times import (
    calendar_months_between,
    month_start,
    whole_days_between,
)
from marketlens.operators.ranking import with_approx_ntiles, with_ntiles
from marketlens.star.columns import CUSTOMER_UNIQUE_ID

# Segments are ordered from best to worst, which is the dashboard's display order.
CAMPAIGN_BY_SEGMENT = {
    "champions": "loyalty_reward",
    "loyal_customers": "loyalty_reward",
    "promising": "nurture",
    "potential_loyalists": "nurture",
    "at_risk": "winback",
    "lost": "reactivation",
}
SEGMENTS = tuple(CAMPAIGN_BY_SEGMENT)
WINBACK_SEGMENTS = ("at_risk", "lost")
CAMPAIGNS = ("second_purchase", *dict.fromkeys(CAMPAIGN_BY_SEGMENT.values()))

# Range of days after a first order in which a customer gets the second-purchase campaign.
SECOND_PURCHASE_DAYS = (30, 60)

MEASURE_COLUMNS = ("recency_days", "frequency", "monetary")
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
NUM_TILES = 5


def compute_rfm_measures(history: DataFrame, as_of: Column) -> DataFrame:
    """Compute each customer's cohort month, days since the last order, order count and spend."""
    return history.select(
        CUSTOMER_UNIQUE_ID,
        month_start("first_order_date").alias("cohort_month"),
        whole_days_between(F.col("last_order_date"), as_of).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )


def rfm_sort_keys(prefix: str = "") -> dict[str, Column]:
    """Map each score column to its integer sort key, prepending ``prefix`` to all column names."""
    recency, frequency, monetary = (F.col(prefix + name) for name in MEASURE_COLUMNS)
    sort_keys = (-recency, frequency, (monetary * 100).cast("bigint"))
    return {
        prefix + score: sort_key
        for score, sort_key in zip(SCORE_COLUMNS, sort_keys, strict=True)
    }


def rfm_scores(
    history: DataFrame, as_of: Column, num_tiles: int = NUM_TILES
) -> DataFrame:
    """Score each measure using exact quintiles, breaking ties by customer id for determinism.

    Most customers order only once, so the lower frequency scores mostly reflect id order.
    """
    return with_ntiles(
        compute_rfm_measures(history, as_of),
        rfm_sort_keys(),
        CUSTOMER_UNIQUE_ID,
        num_tiles,
    )


def approximate_rfm_scores(
    history: DataFrame, as_of: Column, num_tiles: int = NUM_TILES
) -> DataFrame:
    """Score each measure using approximate quantiles. Equal values get equal scores."""
    measures = compute_rfm_measures(history, as_of).select(
        CUSTOMER_UNIQUE_ID, *MEASURE_COLUMNS
    )
    return with_approx_ntiles(measures, rfm_sort_keys(), num_tiles)


def rfm_segment(prefix: str = "") -> Column:
    """Assign a segment from the three 1-5 score columns, whose names may have a ``prefix``."""
    recency, frequency, monetary = (F.col(prefix + name) for name in SCORE_COLUMNS)
    is_frequent = frequency >= 3
    return first_match(
        {
            "champions": F.least(recency, frequency, monetary) >= 4,
            "loyal_customers": (recency >= 3) & is_frequent,
            "promising": recency >= 4,
            "potential_loyalists": recency == 3,
            "at_risk": is_frequent,
        },
        "lost",
    )


def needs_winback() -> Column:
    """Return whether the customer's segment is targeted by win-back campaigns."""
    return F.col("rfm_segment").isin(*WINBACK_SEGMENTS)


def rfm_segments(scores: DataFrame, as_of: Column) -> DataFrame:
    """Return one row per scored customer, with tenure, mean score, segment and campaign."""
    is_second_purchase_due = (F.col("frequency") == 1) & F.col("recency_days").between(
        *SECOND_PURCHASE_DAYS
    )
    default_campaign = lookup_label(CAMPAIGN_BY_SEGMENT, "rfm_segment")
    campaign = F.when(is_second_purchase_due, "second_purchase").otherwise(
        default_campaign
    )
    return scores.select(
        CUSTOMER_UNIQUE_ID,
        "cohort_month",
        calendar_months_between("cohort_month", as_of).alias(
            "months_since_first_order"
        ),
        *MEASURE_COLUMNS,
        *SCORE_COLUMNS,
        ratio(sum(map(F.col, SCORE_COLUMNS)), len(SCORE_COLUMNS), 2).alias("rfm_score"),
        rfm_segment().alias("rfm_segment"),
    ).withColumn("campaign_type", campaign)
