"""Entry points that build the analytical marts and intermediate tables from raw tables.

Functions that write a table do so under ``output_dir``, which defaults to a new folder in shared
storage, and return the written table.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.marts import customers, rfm, sellers
from marketlens.plans.layers import write_model
from marketlens.plans.marketplace import Marketplace


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order, with its customer and payment total."""
    return Marketplace.open(spark, data_dir).delivered_orders


def latest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each customer's latest delivered order."""
    marketplace = Marketplace.open(spark, data_dir)
    return customers.get_latest_location(
        marketplace.purchase_history, marketplace.zip_centroids
    )


def customer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's location, orders, spend, reviews, lateness and lifecycle segment."""
    return write_model(spark, data_dir, output_dir, "customer_summary")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and spend using exact quintiles."""
    return Marketplace.open(spark, data_dir).rfm_scores


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and spend using approximate quantiles."""
    marketplace = Marketplace.open(spark, data_dir)
    return rfm.approximate_rfm_scores(marketplace.purchase_history, marketplace.as_of)


def rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's RFM segment and recommended campaign."""
    return write_model(spark, data_dir, output_dir, "rfm_segments")


def cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of customers retained in each month for each monthly cohort."""
    return write_model(spark, data_dir, output_dir, "cohort_retention")


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's mean review score, all-time and for the last 90 days."""
    return sellers.compute_review_scores(
        Marketplace.open(spark, data_dir).seller_measures
    )


def seller_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's all-time and recent order counts, delivery rate and on-time rate."""
    marketplace = Marketplace.open(spark, data_dir)
    marketplace.use(
        seller_orders=sellers.seller_orders(marketplace.ordered_items, reviews=None)
    )
    return sellers.compute_delivery_metrics(marketplace.seller_measures)


def seller_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each seller's health score, tier, trend and intervention reason."""
    return write_model(spark, data_dir, output_dir, "seller_health")


def seller_health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each seller's health and trend at every month end, to show when a decline began."""
    return sellers.backfill_seller_health(
        Marketplace.open(spark, data_dir).seller_orders
    )
