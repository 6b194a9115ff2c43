"""Streaming tables maintained from the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from marketlens.concurrency import run_concurrently
from marketlens.sources.schemas import STRING, LONG, columns
from marketlens.staging.models import has_order_id, stg_order_changes
from marketlens.star.columns import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from marketlens.storage.incremental import IncrementalTable
from marketlens.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    maintain_running_totals,
)

STATUS_KEYS = ("day", "order_status")
STATUS_SCHEMA = columns(
    day=DateType(),
    order_status=STRING,
    changes=LONG,
    late_deliveries=LONG,
    last_sequence=LONG,
)


def current_orders(
    feed: DataFrame, initial_orders: DataFrame, output_dir: str
) -> LiveTable:
    """Seed a table with the staged orders and upsert the latest feed message for each order.

    The highest ``feed_sequence`` wins, so a late or duplicate message never overwrites a newer one.
    Messages without an order ID are quarantined under ``<output_dir>/unusable``.
    """
    spark = feed.sparkSession
    table = IncrementalTable(
        spark, f"{output_dir}/table", initial_orders.schema, ["order_id"]
    )
    table.upsert(initial_orders, commit=0, version=F.lit(None))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_writer = batch_df.filter(~has_order_id()).write.mode("overwrite")
        changes = stg_order_changes(batch_df)
        run_concurrently(
            spark,
            lambda: quarantine_writer.parquet(
                f"{output_dir}/unusable/batch={batch_id}"
            ),
            lambda: table.upsert(
                changes, commit=batch_id + 1, version=F.col("feed_sequence")
            ),
        )

    return LiveTable(output_dir, feed, merge_batch, table.read)


def daily_order_status(feed: DataFrame, output_dir: str) -> LiveTable:
    """Count order changes and late deliveries per day and status, ignoring duplicate messages.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store retains a few
    bytes for each distinct message.
    """
    valid_df = stg_order_changes(feed, "extracted_at").filter(
        F.col("order_status").isNotNull()
    )
    changes = valid_df.select(
        "feed_sequence",
        F.to_date("extracted_at").alias("day"),
        "order_status",
        (F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)).alias("is_late"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*STATUS_KEYS).agg(
            F.count("*").alias("changes"),
            F.count_if("is_late").alias("late_deliveries"),
            F.max("feed_sequence").alias("last_sequence"),
        )

    deduplicated_df = deduplicate_stream(changes)
    return maintain_running_totals(
        deduplicated_df,
        aggregate_batch,
        STATUS_SCHEMA,
        STATUS_KEYS,
        output_dir,
        ["last_sequence"],
    )
