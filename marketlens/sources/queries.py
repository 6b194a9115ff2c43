"""Ingestion jobs that read from a directory of raw tables.

Each job writes its table under ``output_dir``, which defaults to a new directory in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.times import utc_literal
from marketlens.sources.flatten import flatten_records
from marketlens.sources.raw import get_extraction_times, load_extract, read_raw
from marketlens.storage.warehouse import Warehouse


def flatten_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested change feed messages by one level and write them as a raw table."""
    flattened_df = flatten_records(read_raw(spark, data_dir, "raw_order_feed"))
    return Warehouse(spark, output_dir).replace("raw_order_feed_flat", flattened_df)


def load_raw_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived seller extracts in order, overwriting one raw table with each.

    The latest extract is loaded twice to simulate a job retry. The load is idempotent.
    """
    extracts = read_raw(spark, data_dir, "raw_seller_extracts")
    warehouse = Warehouse(spark, output_dir)
    table_name = "raw_sellers_replayed"
    extraction_times = get_extraction_times(extracts)
    if not extraction_times:
        return warehouse.replace(table_name, extracts)
    for extracted_at in [*extraction_times, extraction_times[-1]]:
        extract = extracts.filter(F.col("extracted_at") == utc_literal(extracted_at))
        loaded_df = load_extract(warehouse, table_name, extract, extracted_at)
    return loaded_df
