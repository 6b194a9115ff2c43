"""Export queries that run on a directory of raw tables or on the daily job's output directory.

Each query writes to ``output_dir``, by default a new directory in shared scratch storage, then
reads the written data back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.concurrency import map_concurrently
from marketlens.exports import dashboard, sellers
from marketlens.marts.rfm import WINBACK_SEGMENTS
from marketlens.operators.rows import union_all
from marketlens.plans import layers
from marketlens.plans.marketplace import load_marketplace
from marketlens.plans.output import OutputStore
from marketlens.storage.scratch import materialize


def dashboard_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON document and return one row per numeric value."""
    market = load_marketplace(spark, data_dir).share_facts()
    market.store("delivered_orders", "seller_health").store("purchase_history")
    return dashboard.flatten_metrics(
        layers.publish_dashboard(market, OutputStore(spark, output_dir))
    )


def seller_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily alert and return the declining and inactive sellers it lists."""
    return layers.publish_alert(
        load_marketplace(spark, data_dir), OutputStore(spark, output_dir)
    )


def export_customers_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the win-back list as JSON for the dashboard and campaigns."""
    return layers.publish_winback_list(
        load_marketplace(spark, data_dir), OutputStore(spark, output_dir)
    )
