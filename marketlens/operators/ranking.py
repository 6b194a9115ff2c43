"""Exact row numbers, cumulative sums, ntiles and medians for tables too large for one task.

An unpartitioned window sorts all rows in one task, and a partitioned window does the same for a hot
key. These operators range-partition the data instead and derive offsets from the partition sizes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import truncated_quotient
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.rows import create_literal_df, with_pushdown_barrier
from marketlens.storage.scratch import materialize

# Values are counted in equal-width bands on a log scale, about 22,000 in total. Each integer up to
# LOW_VALUE_THRESHOLD has its own band, so its many ties can be split further by key prefix.
BANDS_PER_LOG_UNIT = 256
LOW_VALUE_THRESHOLD = 100
KEY_PREFIX_LENGTH = 2

# Maximum number of rows to sort in a single task.
ONE_TASK_ROWS = 200_000


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number in the given order, and ``out_of``, the row count.

    With ``within``, each group of those non-null columns is numbered separately. ``order_by`` should
    end in a unique column, which makes the result deterministic and lets ties span partitions.
    """
    partitioned_df = _range_partition(rows, [*within, *order_by])
    group_window = Window.partitionBy(*within)
    sizes_df = partitioned_df.groupBy("_range", *within).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    offsets_df = sizes_df.select(
        "_range",
        *within,
        (
            F.sum("size").over(group_window.orderBy("_range")) - F.col("last_serial")
        ).alias("_shift"),
        F.sum("size").over(group_window).alias("out_of"),
    )
    # Without groups there is only one offset per shuffle partition, so broadcasting is safe.
    offsets_df = (
        broadcast_if_small(materialize(offsets_df))
        if within
        else F.broadcast(offsets_df)
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias("position")
    return partitioned_df.join(offsets_df, ["_range", *within]).select(
        *rows.columns, row_number, "out_of"
    )


def with_exclusive_cumsum(
    rows: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``total_before``, the sum of the non-null ``value_col`` over all preceding rows.

    With ``within``, each group of those non-null columns is summed separately.
    """
    partitioned_df = _range_partition(rows, [*within, *order_by])
    partition_cols = ["_range", *within]
    running_total = F.sum("total").over(Window.partitionBy(*within).orderBy("_range"))
    totals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(value_col).alias("total")
    )
    offsets_df = totals_df.select(
        *partition_cols, (running_total - F.col("total")).alias("_shift")
    )
    offsets_df = (
        broadcast_if_small(materialize(offsets_df))
        if within
        else F.broadcast(offsets_df)
    )

    local_cumsum = F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("_serial")
    )
    total_before = (F.col("_shift") + local_cumsum - F.col(value_col)).alias(
        "total_before"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .repartitionById(num_partitions, "_range")
        .select(*rows.columns, total_before)
    )


def with_ntiles(
    rows: DataFrame, measures: Mapping[str, Column], key: str, num_tiles: int
) -> DataFrame:
    """Add a column per measure that equals ``ntile(num_tiles)`` ordered by the measure, then ``key``.

    Measures must be integers, and ``key`` a unique, non-null string column. Rows with a null measure
    are excluded from that ordering and get a null tile. To avoid a global sort, the last row of each
    tile is looked up and every row is compared with those boundaries.
    """
    if num_tiles < 2:
        raise ValueError("There must be at least two tiles.")
    # Materialize each measure under its output column name to keep the comparisons cheap.
    rows = materialize(rows.withColumns(dict(measures)))
    exploded_measures = F.posexplode(F.array(*measures)).alias("measure", "value")
    boundaries = _find_ntile_boundaries(
        rows.select(exploded_measures, F.col(key).alias("key")).dropna(), num_tiles
    )

    def assign_ntile(measure_index: int, value: Column) -> Column:
        conditions = [
            (value > boundary.value)
            | ((value == boundary.value) & (F.col(key) > boundary.key))
            for boundary in boundaries
            if boundary.measure == measure_index
        ]
        return (
            _ntile_from_conditions(conditions)
            if conditions
            else F.lit(None).cast("int")
        )

    ntile_cols = {
        name: assign_ntile(index, F.col(name)) for index, name in enumerate(measures)
    }
    return with_pushdown_barrier(rows, ntile_cols)


def with_approx_ntiles(
    rows: DataFrame, measures: Mapping[str, Column], num_tiles: int, accuracy: int = 500
) -> DataFrame:
    """Add an ntile column per measure from approximate percentiles, without sorting the rows.

    Equal values share a tile. Each cut point has a relative rank error of at most ``1 / accuracy``.
    """
    rows = materialize(rows)
    probabilities = [tile / num_tiles for tile in range(1, num_tiles)]
    cut_points = rows.agg(
        *[
            F.percentile_approx(measure.cast("double"), probabilities, accuracy).alias(
                name
            )
            for name, measure in measures.items()
        ]
    ).first()
    return rows.withColumns(
        {
            name: _ntile_from_conditions(
                [measure.cast("double") > cut for cut in cut_points[name] or []]
            )
            for name, measure in measures.items()
        }
    )


def exact_medians(
    rows: DataFrame, group: str, value_col: str, spread_by: str
) -> DataFrame:
    """Return the exact ``median`` of each group's non-null values, omitting groups with none.

    The built-in ``median`` holds all of a group's values in the memory of one task. ``spread_by``
    is any column that varies between rows; it acts as a salt so a frequent value can span partitions.
    """
    non_null_df = rows.filter(F.col(value_col).isNotNull()).select(
        group, value_col, spread_by
    )
    ranked_df = with_row_number(non_null_df, [value_col, spread_by], within=[group])
    is_middle_row = (F.col("position") * 2 - F.col("out_of")).between(0, 2)
    return (
        ranked_df.filter(is_middle_row)
        .groupBy(group)
        .agg(F.avg(value_col).alias("median"))
    )


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are resampled on each evaluation, so materialize to keep the ids stable.
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(rows.orderBy(*order_by).withColumns(id_cols))


def _find_ntile_boundaries(values: DataFrame, num_tiles: int) -> list[Row]:
    """Return the ``measure``, ``value`` and ``key`` of the last row in each tile but the final one.

    Rows are counted in order-preserving buckets. The cumulative count gives the bucket and position
    at which each tile ends, so only the rows in those few buckets need to be ranked.
    """
    bucket_cols = ["measure", "band", "key_start"]
    magnitude = F.abs("value")
    band = F.floor(F.signum("value") * F.log1p(magnitude) * BANDS_PER_LOG_UNIT)
    key_prefix = F.when(
        magnitude <= LOW_VALUE_THRESHOLD, F.substring("key", 1, KEY_PREFIX_LENGTH)
    )
    values = values.withColumns({"band": band, "key_start": key_prefix.otherwise("")})

    measure_window = Window.partitionBy("measure")
    bucket_size = F.col("count")
    total = F.col("total")
    tile = F.col("tile")
    tile_end = truncated_quotient(total, num_tiles) * tile + F.least(
        total % num_tiles, tile
    )
    boundary_buckets = (
        values.groupBy(*bucket_cols)
        .count()
        .select(
            "*",
            (
                F.sum(bucket_size).over(measure_window.orderBy(*bucket_cols))
                - bucket_size
            ).alias("before"),
            F.sum(bucket_size).over(measure_window).alias("total"),
        )
        .withColumn(
            "tile", F.explode(F.lit(list(range(1, num_tiles))).cast("array<int>"))
        )
        .select(
            *bucket_cols,
            "tile",
            bucket_size,
            (tile_end - F.col("before")).alias("place"),
        )
        .filter(F.col("place").between(1, bucket_size))
        .collect()
    )
    if not boundary_buckets:
        return []

    schema = "measure int, band bigint, key_start string, tile int, count bigint, place bigint"
    buckets_df = F.broadcast(
        create_literal_df(values.sparkSession, boundary_buckets, schema)
    )
    candidates_df = values.join(buckets_df, bucket_cols)
    boundary_cols = ["measure", "tile"]
    order_cols = ["value", "key"]
    if max(bucket["count"] for bucket in boundary_buckets) <= ONE_TASK_ROWS:
        bucket_window = Window.partitionBy(*boundary_cols).orderBy(*order_cols)
        ranked_df = candidates_df.withColumn(
            "position", F.row_number().over(bucket_window)
        )
    else:
        ranked_df = with_row_number(candidates_df, order_cols, within=boundary_cols)
    return (
        ranked_df.filter(F.col("position") == F.col("place"))
        .select("measure", *order_cols)
        .collect()
    )


def _ntile_from_conditions(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(1))
