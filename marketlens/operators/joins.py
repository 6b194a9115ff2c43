"""Skew-resistant joins for tables with hot keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.storage.scratch import materialize

MAX_PARTITIONS = 2**24
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_TEXT_LIMIT = 32 * 2**20

# Minimum row count for a hot key, and a sampling fraction large enough to detect one.
HOT_KEY_ROWS = 10_000
SAMPLED_SHARE = 0.003


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    even: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``summary_df`` aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
    directly from a shuffle. A side just aggregated by the join key does not, so a hot key would go
    to one task. ``coalesce`` to an unreachable partition count merges nothing but hides the
    summary's partitioning, which forces a small extra shuffle and enables the skew join
    optimization. Set ``even`` to skip that shuffle when the key is known not to be skewed.
    """
    return rows.join(
        summary_df if even else summary_df.coalesce(MAX_PARTITIONS), on, how
    )


def find_hot_keys(table: DataFrame, key: str) -> list:
    """Return the values of ``key`` that fill at least half of an average shuffle partition.

    There are thus at most twice as many hot keys as shuffle partitions, and no other value can skew
    a join. They are estimated from a sample, which affects the join strategy but never the result.
    """
    keys_df = table.select(key).dropna()
    if keys_df.rdd.getNumPartitions() <= 1:
        # A single-partition table is small enough to join in one task.
        return []
    counts_df = keys_df.sample(SAMPLED_SHARE, seed=0).groupBy(key).count()
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half_partition_rows = counts_df.agg(F.sum("count") / (2 * num_partitions)).scalar()
    threshold = F.greatest(half_partition_rows, F.lit(HOT_KEY_ROWS * SAMPLED_SHARE))
    return [row[key] for row in counts_df.filter(F.col("count") >= threshold).collect()]


def has_no_hot_keys(table: DataFrame, *keys: str) -> bool:
    """Return whether none of the ``keys`` columns has a hot value, including null.

    If so, one shuffle by such a key can be reused by all aggregations and joins that include it.
    """
    return not any(
        find_hot_keys(table.select(F.xxhash64(key).alias(key)), key) for key in keys
    )


def skew_safe_left_join(
    rows: DataFrame, details_df: DataFrame, key: str, hot_keys: Collection = ()
) -> DataFrame:
    """Left join ``rows`` to ``details_df``, using an inner join for the right side's ``hot_keys``.

    AQE can split skewed partitions on either side of an inner join, but only on the left side of a
    left join. Every hot key must exist in ``details_df``, so that both join types give the same rows.
    """
    if not hot_keys:
        return rows.join(details_df, key, "left")
    is_hot = F.col(key).isNotNull() & F.col(key).isin(*hot_keys)
    non_skewed_df = rows.filter(~is_hot).join(details_df.filter(~is_hot), key, "left")
    return non_skewed_df.unionByName(
        rows.filter(is_hot).join(details_df.filter(is_hot), key)
    )


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Measure ``rows`` and add a broadcast hint if small enough. Expects flat, materialized input."""
    return F.broadcast(rows) if _is_small(rows, limit) else rows


class KeySet:
    """The distinct values of a table's ``key``, for semi and anti joins with much larger tables.

    A small set is broadcast. For a large set, only a bitmap of its hashes is broadcast, using at
    most ``limit`` words. As with a Bloom filter, rows whose bit is unset cannot match and skip the
    shuffle; only the remaining rows are shuffled and compared.
    """

    def __init__(
        self, table: DataFrame, key: str, limit: int = BROADCAST_ROW_LIMIT
    ) -> None:
        self._key, self._words = key, limit
        keys_df = materialize(table.select(key).dropna().distinct())
        self._is_small = _is_small(keys_df.select(F.col(key).cast("string")), limit)
        self._values = F.broadcast(keys_df) if self._is_small else keys_df

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return join_summary(self._candidates(rows), self._values, self._key, "semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        unmatched_df = join_summary(
            self._candidates(rows), self._values, self._key, "anti"
        )
        return (
            unmatched_df
            if self._is_small
            else unmatched_df.unionByName(self._by_bit(rows, False))
        )

    def _candidates(self, rows: DataFrame) -> DataFrame:
        return rows if self._is_small else self._by_bit(rows, True)

    def _by_bit(self, rows: DataFrame, is_set: bool) -> DataFrame:
        key_hash = F.xxhash64(self._key)
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(self._words))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        bitmap_df = self._values.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        joined_df = rows.withColumn("_word", word_index).join(
            F.broadcast(bitmap_df), "_word", "left"
        )
        might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        return joined_df.filter(might_match == is_set).select(*rows.columns)


def point_in_time_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the version of its ``key`` that was valid at ``time_col``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while open).
    This is an equi-join on the key, so each event is compared only with versions of its own key.
    """
    event_time = F.col(time_col)
    join_condition = (
        (F.col(key) == F.col("version_key"))
        & (F.col("valid_from") <= event_time)
        & (F.col("valid_to").isNull() | (event_time < F.col("valid_to")))
    )
    renamed_versions_df = versions_df.withColumnRenamed(key, "version_key")
    return join_summary(events_df, renamed_versions_df, join_condition, how).drop(
        "version_key"
    )


def compute_key_coverage(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return each non-null foreign key ``value`` with its ``child_rows`` and ``has_parent`` flag.

    Aggregating the union of both tables, instead of using an anti join, lets partial aggregation
    collapse duplicates before the shuffle.
    """
    child_keys_df = child_df.select(
        F.col(foreign_key).alias("value"), F.lit(False).alias("is_parent")
    )
    parent_keys_df = parent_df.select(
        F.col(key).alias("value"), F.lit(True).alias("is_parent")
    )
    return (
        child_keys_df.unionByName(parent_keys_df)
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("child_rows"),
            F.max("is_parent").alias("has_parent"),
        )
        .filter(F.col("child_rows") > 0)
    )


def _is_small(rows: DataFrame, limit: int) -> bool:
    size_exprs = [
        F.sum(F.octet_length(name)) for name, dtype in rows.dtypes if dtype == "string"
    ]
    row_count, *text_bytes = rows.agg(F.count("*"), *size_exprs).first()
    return row_count <= limit and sum(filter(None, text_bytes)) <= BROADCAST_TEXT_LIMIT
