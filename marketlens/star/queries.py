"""Queries that build the star schema from a directory of raw tables.

Queries that write a table do so under ``output_dir``, which defaults to a new directory in shared
scratch storage, and return the stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.geo import is_valid_coordinate
from marketlens.operators.geometric_median import compute_geometric_medians
from marketlens.plans import layers
from marketlens.plans.marketplace import Marketplace
from marketlens.plans.output import OutputStore
from marketlens.star import facts


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of each zip code."""
    return Marketplace.open(spark, data_dir).zip_centroids


def zip_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip code, a centre that is robust to outliers."""
    points = Marketplace.open(spark, data_dir).stg_geolocation
    valid_points = points.filter(F.col("zip_code").isNotNull() & is_valid_coordinate())
    return compute_geometric_medians(valid_points, "zip_code", "latitude", "longitude")


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension, with the coordinates of each address."""
    return layers.write_model(spark, data_dir, output_dir, "dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with English category, photo count, weight and size."""
    return layers.write_model(spark, data_dir, output_dir, "dim_products")


def dim_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension of current sellers, with the coordinates of each address."""
    return layers.write_model(spark, data_dir, output_dir, "dim_sellers")


def seller_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored SCD Type 2 history of seller addresses."""
    marketplace = Marketplace.open(spark, data_dir)
    return layers.update_seller_history(marketplace, OutputStore(spark, output_dir))


def dim_sellers_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each seller's address, with coordinates and validity period."""
    return layers.write_model(spark, data_dir, output_dir, "dim_sellers_history")


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total payment value and maximum number of installments for each order."""
    return Marketplace.open(spark, data_dir).order_payment_totals


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the item-level fact table, with order details, payment totals and delivery metrics."""
    return layers.write_model(spark, data_dir, output_dir, "fact_orders")


def fact_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the review fact table, with the customer ID and a sentiment label."""
    return layers.write_model(spark, data_dir, output_dir, "fact_reviews")


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of timestamp for the marts: 24 hours after the latest purchase."""
    as_of = Marketplace.open(spark, data_dir).as_of
    return spark.range(1, numPartitions=1).select(as_of.alias("as_of"))


def seller_location_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the seller's address as of the purchase time."""
    marketplace = Marketplace.open(spark, data_dir)
    return facts.seller_location_at_sale(
        marketplace.ordered_items, marketplace.seller_snapshot
    )
