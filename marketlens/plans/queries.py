"""Entry points that run entire layers and the daily job on a directory of raw tables.

Each writes to ``output_dir`` (default: a new shared scratch directory) and returns a summary of
the run. For reproducibility, current sellers are dated one day after the last archived extract.
"""

from contextlib import suppress
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from marketlens.operators.rows import create_literal_df, union_all
from marketlens.plans import layers
from marketlens.plans.marketplace import DATE_DEPENDENT_LABELS, Marketplace
from marketlens.plans.options import ModelOptions, RefreshOptions
from marketlens.plans.output import OutputStore

DEFAULT_REBUILD_DATE = datetime(2018, 8, 1)


def build_staging_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight staging views, and return the results of their 52 assertions."""
    market = Marketplace.open(spark, data_dir)
    return _select_assertion_results(
        layers.publish_staging(market, OutputStore(spark, output_dir))
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four dimensions and two facts, and return the results of their 56 assertions."""
    market = Marketplace.open(spark, data_dir)
    output = OutputStore(spark, output_dir)
    layers.update_seller_history(market, output)
    layers.write_star_schema(market, output)
    return _select_assertion_results(layers.check_star_schema(market, output))


def build_analytical_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four analytical marts, and return the results of their 47 assertions."""
    market = Marketplace.open(spark, data_dir).share_facts()
    output = OutputStore(spark, output_dir)
    layers.write_marts(market, output)
    return _select_assertion_results(layers.check_marts(market, output))


def marts_as_of_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_REBUILD_DATE,
) -> DataFrame:
    """Rebuild the customer and seller marts as of the given date, and count the members per label.

    Orders after that date are kept and count as recent.
    """
    market = Marketplace.open(spark, data_dir, as_of=as_of).share_facts()
    layers.write_marts(
        market, OutputStore(spark, output_dir), list(DATE_DEPENDENT_LABELS)
    )
    labels_df = union_all(
        mart.unpivot([], DATE_DEPENDENT_LABELS[name], "dimension", "label")
        for name, mart in market.models(*DATE_DEPENDENT_LABELS).items()
    )
    return labels_df.groupBy("dimension", "label").agg(F.count("*").alias("members"))


def _select_assertion_results(validation: layers.ValidationResult) -> DataFrame:
    model_col = F.col("table_name").alias("model")
    return validation.results.select(
        model_col, "check_name", "column_name", "unexpected", "success"
    )
