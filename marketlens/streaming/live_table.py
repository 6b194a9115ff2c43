"""Tables maintained by streaming queries, with exactly-once semantics across restarts."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import apply_defaults
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.storage.incremental import IncrementalTable
from marketlens.storage.scratch import materialize

# Raise maxFileAge: by default Spark skips files over a week older than the newest one it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_inbox(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from the Parquet files that arrive under ``<landing_dir>/<table_name>``.

    Files must appear atomically, so write them elsewhere and move them in.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name]).options(
        **FILE_SOURCE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{table_name}")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp. The
    state store retains every distinct row, so rows should be narrow.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``updates``, with callbacks to ``merge`` a micro-batch and ``read`` the result.

    The table and the checkpoint are both stored in ``folder`` and must be kept or deleted together.
    Spark replays a micro-batch after a failure, so ``merge`` must be idempotent.
    """

    folder: str
    updates: DataFrame
    merge: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        apply_defaults(self.updates.sparkSession)
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.merge)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    keep: Column | None = None,
) -> LiveTable:
    """Persist a streaming aggregation by upserting the groups that each micro-batch updates.

    A group that fails the ``keep`` predicate is deleted from the table but remains in the state
    store.
    """
    spark = aggregate_df.sparkSession
    table = IncrementalTable(
        spark, f"{output_dir}/table", aggregate_df.schema, keys, keep
    )
    return _build_upsert_table(
        aggregate_df, lambda batch_df: batch_df, table, output_dir
    )


def maintain_running_totals(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    schema: StructType,
    keys: Sequence[str],
    output_dir: str,
    max_columns: Collection[str] = (),
    partition_by: str | None = None,
) -> LiveTable:
    """Maintain running totals by adding each ``aggregate_batch`` result to the stored rows by key.

    Columns in ``max_columns`` keep their maximum instead. Unlike a streaming aggregation, each
    micro-batch is aggregated by a batch job, which can pre-aggregate before a join and split
    skewed keys. Only the ``partition_by`` partitions that the micro-batch affects are read.
    """
    spark = stream.sparkSession
    table = IncrementalTable(
        spark, f"{output_dir}/table", schema, keys, partition_by=partition_by
    )
    agg_exprs = [
        (F.max if name in max_columns else F.sum)(name)
        .cast(schema[name].dataType)
        .alias(name)
        for name in schema.names
        if name not in keys
    ]

    def compute_updated_totals(batch_df: DataFrame) -> DataFrame:
        batch_totals = materialize(aggregate_batch(batch_df))
        stored_totals = table.read_keys(broadcast_if_small(batch_totals))
        return stored_totals.unionByName(batch_totals).groupBy(*keys).agg(*agg_exprs)

    return _build_upsert_table(stream, compute_updated_totals, table, output_dir)


def _build_upsert_table(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    output_dir: str,
) -> LiveTable:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            # A replayed micro-batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(compute_changes(batch_df), batch_id)

    return LiveTable(output_dir, stream, merge_batch, table.read)
