"""Entry points that run the staging models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.marketplace import Marketplace


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with zero-padded zip codes and exact duplicates removed."""
    return Marketplace.open(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with zero-padded zip codes and exact duplicates removed."""
    return Marketplace.open(spark, data_dir).stg_sellers


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates recorded for each zip code, with exact duplicates removed."""
    return Marketplace.open(spark, data_dir).stg_geolocation


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with UTC timestamps. Unparseable timestamps become null."""
    return Marketplace.open(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with a parsed shipping deadline and decimal amounts."""
    return Marketplace.open(spark, data_dir).stg_order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with integer counts and decimal amounts."""
    return Marketplace.open(spark, data_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed reviews with their full text and exact duplicates removed."""
    return Marketplace.open(spark, data_dir).stg_order_reviews


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category and integer counts."""
    return Marketplace.open(spark, data_dir).stg_products
