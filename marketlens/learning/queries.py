"""Entry points that run the ML models on a directory of raw tables or on the daily job's output.

Queries that save a model write it under ``output_dir``, which defaults to a new directory in
shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.ids import unpack_ids
from marketlens.learning import (
    clusters,
    late_delivery,
    recommendations,
    repeat_purchase,
    seller_churn,
)
from marketlens.plans.marketplace import load_marketplace
from marketlens.plans.output import OutputStore


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into six segments by recency, frequency and spend."""
    model_dir = OutputStore(spark, output_dir).model("customer_clusters")
    return clusters.cluster_customers(
        load_marketplace(spark, data_dir).rfm_segments, model_dir
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of ordering again within 120 days of their first order."""
    marketplace = load_marketplace(spark, data_dir)
    examples = repeat_purchase.build_first_order_examples(
        marketplace.delivered_orders,
        marketplace.stg_order_items,
        marketplace.stg_order_payments,
        marketplace.dim_products,
        marketplace.as_of,
    )
    model_dir = OutputStore(spark, output_dir).model("repeat_purchase")
    return repeat_purchase.predict_repeat_purchases(examples, model_dir)


def late_delivery_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each order's probability, at purchase time, of arriving after its promised date."""
    marketplace = load_marketplace(spark, data_dir)
    examples = late_delivery.build_order_examples(
        marketplace.delivered_orders,
        marketplace.ordered_items,
        marketplace.dim_sellers,
        marketplace.zip_centroids,
        marketplace.as_of,
    )
    model_dir = OutputStore(spark, output_dir).model("late_delivery")
    return late_delivery.predict_lateness(examples, model_dir)


def seller_churn_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each active seller's probability of going 90 days without an order."""
    marketplace = load_marketplace(spark, data_dir)
    examples = unpack_ids(
        seller_churn.build_seller_examples(
            marketplace.packed.ordered_items, marketplace.as_of
        )
    )
    return seller_churn.predict_churn(
        examples, OutputStore(spark, output_dir).model("seller_churn")
    )


def nurture_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per nurture campaign customer, based on similar customers' purchases."""
    marketplace = load_marketplace(spark, data_dir).store("delivered_orders")
    purchases = recommendations.build_purchases(
        marketplace.delivered_orders,
        marketplace.stg_order_items,
        marketplace.dim_products,
    )
    audience = marketplace.rfm_segments.filter(F.col("campaign_type") == "nurture")
    return recommendations.recommend_products(purchases, audience)
