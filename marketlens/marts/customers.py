"""Customer summary mart and its rollups from order items to orders to unique customers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.labels import first_match
from marketlens.functions.rounding import mean, money_ratio, percent, sum_money
from marketlens.functions.times import utc_literal, whole_days_between
from marketlens.operators.joins import join_summary
from marketlens.star.columns import ADDRESS_COLUMNS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.star.dimensions import with_coordinates
from marketlens.star.facts import is_delivered

LIFECYCLE_SEGMENTS = ("new", "active", "at_risk", "churned")

# Maximum days since the last order for each lifecycle segment.
NEW_DAYS, ACTIVE_DAYS, AT_RISK_DAYS = 90, 180, 365

EPOCH = datetime(1970, 1, 1)


def delivered_orders(
    fact: DataFrame, customers: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Return one row per delivered order with a known customer, so payments are counted once.

    Conflicting duplicate order or customer rows resolve to the minimum by the output columns.
    Items are pre-aggregated to orders unless ``skew_free`` says there is no hot order or customer.
    """
    # Separate aggregates let Spark prune the payment, lateness and address columns when unused
    # downstream. The payment total is the same on all rows of an order, so it never breaks a tie.
    payment_total = F.max("total_payment_value").alias("total_payment_value")
    orders = fact.filter(is_delivered() & F.col(PURCHASED_AT).isNotNull())
    if not skew_free:
        by_order = orders.groupBy("order_id", "customer_id", PURCHASED_AT)
        orders = by_order.agg(payment_total, F.min("is_late").alias("is_late"))
    deduplicated_customers = (
        customers.filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(CUSTOMER_UNIQUE_ID).alias(CUSTOMER_UNIQUE_ID),
            F.min(F.struct(CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS)).alias("home"),
        )
    )
    identity_columns = ["customer_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    address_fields = [F.col("home")[name].alias(name) for name in ADDRESS_COLUMNS]
    deduplicated_orders = (
        join_summary(orders, deduplicated_customers, "customer_id", even=skew_free)
        .groupBy("order_id")
        .agg(
            F.min(F.struct(*identity_columns)).alias("identity"),
            payment_total,
            F.min(
                F.struct("customer_id", PURCHASED_AT, "is_late", *address_fields)
            ).alias("details"),
        )
    )
    detail_columns = [f"details.{name}" for name in ("is_late", *ADDRESS_COLUMNS)]
    return deduplicated_orders.select(
        "order_id", "identity.*", "total_payment_value", *detail_columns
    )


def latest_order_struct(columns: Sequence[str]) -> Column:
    """Aggregate the latest order's ``columns`` into a struct, breaking ties by smallest id."""
    newest_first = (utc_literal(EPOCH) - F.col(PURCHASED_AT)).alias("newest_first")
    return F.min(F.struct(newest_first, "order_id", *columns))


def purchase_history(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders per customer, including the latest order's address."""
    totals = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias("total_orders"),
        F.min(PURCHASED_AT).alias("first_order_date"),
        F.max(PURCHASED_AT).alias("last_order_date"),
        sum_money("total_payment_value").alias("total_spend"),
        F.count_if("is_late").alias("late_orders"),
        latest_order_struct(ADDRESS_COLUMNS).alias("latest"),
    )
    return totals.select("*", *[f"latest.{name}" for name in ADDRESS_COLUMNS]).drop(
        "latest"
    )


def get_first_two_order_times(orders: DataFrame) -> DataFrame:
    """Return each customer's ``first_order_at``, and ``next_order_at`` if they ordered later.

    Scans the orders twice to avoid skew: a window would put all of a reseller's orders in one task.
    """
    purchased_at = F.col(PURCHASED_AT)
    first_orders = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.min(purchased_at).alias("first_order_at")
    )
    repeat_purchased_at = F.when(purchased_at > F.col("first_order_at"), purchased_at)
    return (
        join_summary(orders, first_orders, CUSTOMER_UNIQUE_ID)
        .groupBy(CUSTOMER_UNIQUE_ID, "first_order_at")
        .agg(F.min(repeat_purchased_at).alias("next_order_at"))
    )


def get_latest_location(history: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return the address and coordinates of each customer's latest delivered order."""
    return with_coordinates(
        history.select(CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS), centroids
    )


def lifecycle_segment(days_since_last_order: Column, order_count: Column) -> Column:
    """Assign a lifecycle segment from the days since the last order and the order count."""
    return first_match(
        {
            "new": (days_since_last_order <= NEW_DAYS) & (order_count == 1),
            "active": days_since_last_order <= ACTIVE_DAYS,
            "at_risk": days_since_last_order <= AT_RISK_DAYS,
        },
        "churned",
    )


def customer_summary(
    history: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    centroids: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Summarize each customer's location, orders, spend, reviews, lateness and lifecycle segment.

    The average review score covers all of a customer's reviews, regardless of order status or date.
    The join fans out on ``customer_id``, so a review counts twice if its id has two address rows.
    """
    review_scores = (
        reviews.select("customer_id", "review_score")
        .join(customers.select("customer_id", CUSTOMER_UNIQUE_ID), "customer_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(mean("review_score", 2).alias("avg_review_score"))
    )
    order_count = F.col("total_orders")
    days_since_last_order = whole_days_between(F.col("last_order_date"), as_of)
    return with_coordinates(
        history.join(review_scores, CUSTOMER_UNIQUE_ID, "left"), centroids
    ).select(
        CUSTOMER_UNIQUE_ID,
        "state",
        "city",
        "latitude",
        "longitude",
        "total_orders",
        "first_order_date",
        "last_order_date",
        days_since_last_order.alias("days_since_last_order"),
        "total_spend",
        money_ratio(F.col("total_spend"), order_count).alias("avg_order_value"),
        "avg_review_score",
        "late_orders",
        percent(F.col("late_orders"), order_count).alias("pct_late_orders"),
        lifecycle_segment(days_since_last_order, order_count).alias("customer_segment"),
    )
