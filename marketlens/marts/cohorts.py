"""Monthly retention of customer cohorts, grouped by month of first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import percent
from marketlens.functions.times import calendar_months_between, month_start
from marketlens.star.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention for each cohort and month in which the cohort had a delivered order."""
    # The set stays small regardless of order count: at most one entry per calendar month.
    active_months = orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.collect_set(month_start(PURCHASED_AT)).alias("months")
    )
    retained_counts = (
        active_months.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("order_month"),
        )
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("customers_retained"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("customers_retained").over(Window.partitionBy("cohort_month"))
    return retained_counts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        calendar_months_between("cohort_month", "order_month").alias(
            "months_since_first"
        ),
        "order_month",
        "cohort_size",
        "customers_retained",
        percent(F.col("customers_retained"), F.col("cohort_size"), 2).alias(
            "retention_rate_pct"
        ),
    )
