"""Slowly changing dimension (SCD) Type 2 history from full extracts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.times import utc_literal
from marketlens.operators.rows import get_min_row_per_key


def compute_scd2_changes(
    extracts_df: DataFrame,
    run_times: Sequence[datetime],
    key: str,
    tracked_cols: Sequence[str],
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Return the SCD Type 2 versions opened or closed by a series of full extracts.

    Each run consists of the rows whose ``extracted_at`` equals its entry in ``run_times``. A run may
    be empty, and all runs must be later than anything in ``history_df``. A version is opened when a
    key appears or reappears and closed when the key is missing; a change in a tracked column does
    both. Null keys are ignored, and duplicate keys within a run are deduplicated to the minimum row.

    Returns the key, the tracked columns, ``valid_from`` and ``valid_to``. All runs are applied in
    a single pass, and each window partition holds at most one row per run.
    """
    run_timestamps = F.array(
        *[utc_literal(run_time) for run_time in [*sorted(run_times), None]]
    )
    runs_df = extracts_df.withColumn(
        "run", F.array_position(run_timestamps, F.col("extracted_at"))
    )
    runs_df = runs_df.filter(F.col(key).isNotNull() & (F.col("run") > 0))
    snapshots_df = get_min_row_per_key(
        runs_df, [key, "run", "extracted_at"], tracked_cols
    )
    snapshots_df = snapshots_df.withColumnRenamed("extracted_at", "valid_from")
    if history_df is not None:
        open_versions_df = history_df.filter(F.col("valid_to").isNull()).withColumn(
            "run", F.lit(0)
        )
        snapshots_df = snapshots_df.unionByName(
            open_versions_df.select(*snapshots_df.columns)
        )

    key_window = Window.partitionBy(key).orderBy("run")
    tracked_values = F.struct(*tracked_cols)
    in_previous_run = F.lag("run").over(key_window).eqNullSafe(F.col("run") - 1)
    is_unchanged = in_previous_run & F.lag(tracked_values).over(key_window).eqNullSafe(
        tracked_values
    )
    versions_df = (
        snapshots_df.withColumn("opened_at", F.when(~is_unchanged, F.col("valid_from")))
        .withColumn("valid_from", F.max("opened_at").over(key_window))
        .groupBy(key, *tracked_cols, "valid_from")
        .agg(
            F.get(run_timestamps, F.max("run").cast("int")).alias("valid_to"),
            (F.min("run") > 0).alias("is_new"),
        )
    )
    return versions_df.filter(F.col("is_new") | F.col("valid_to").isNotNull()).drop(
        "is_new"
    )
