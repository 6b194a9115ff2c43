"""Entry points that run data quality checks on a directory of raw tables.

Checks that persist results write to ``output_dir`` (default: a new shared scratch directory).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.concurrency import map_concurrently
from marketlens.operators.rows import union_all
from marketlens.plans import layers
from marketlens.plans.marketplace import Marketplace
from marketlens.plans.output import OutputStore
from marketlens.quality.suites import RAW_VALUE_RULES
from marketlens.staging.models import cast_review_columns
from marketlens.storage.warehouse import Warehouse


def raw_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the 44 blocking rules, and return each rule's observed value and pass/fail status."""
    validation = layers.check_raw(
        Marketplace.open(spark, data_dir), OutputStore(spark, output_dir)
    )
    return validation.results.select(
        "table_name", "check_name", "column_name", "observed", "success"
    )


def raw_anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the count and severity of each of the 21 advisory anomalies."""
    return layers.report_anomalies(
        Marketplace.open(spark, data_dir), OutputStore(spark, output_dir)
    )
