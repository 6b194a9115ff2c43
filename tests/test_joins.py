"""Tests that joins match a plain join and avoid partition skew when one key has a third of the rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlens.operators import joins
from marketlens.operators.rows import replicate_rows
from tests.comparison import (
    collect_by_key,
    max_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import make_df


def make_skewed_df(spark, num_rows: int = 60_000):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    ids_df = spark.range(num_rows, numPartitions=16)
    return ids_df.select(
        key.alias("key"), F.md5(F.col("id").cast("string")).alias("payload")
    )


def test_join_summary_splits_hot_key_across_partitions(spark, as_on_a_cluster):
    df = make_skewed_df(spark)
    summary_df = df.groupBy("key").count()
    assert max_partition_share(df.join(summary_df, "key")) > 1 / 3
    assert max_partition_share(joins.join_summary(df, summary_df, "key")) < 0.1


def test_skew_safe_left_join_splits_hot_key_on_right_side(spark, as_on_a_cluster):
    right_df = make_skewed_df(spark)
    keys = [None, "hot", "unknown", *map(str, range(60_000))]
    left_df = make_df(spark, "key string", [(key,) for key in keys])
    hot_keys = joins.find_hot_keys(right_df, "key")
    plain_df = left_df.join(right_df, "key", "left")
    balanced_df = joins.skew_safe_left_join(left_df, right_df, "key", hot_keys)

    assert hot_keys == ["hot"]
    assert collect_sorted_rows(balanced_df) == collect_sorted_rows(plain_df)
    assert max_partition_share(plain_df) > 1 / 4
    assert max_partition_share(balanced_df) < 0.1


def test_detects_all_150_hot_keys_when_each_fills_a_partition(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    right_df = spark.range(60_000, numPartitions=4).select(
        (F.col("id") % 150).alias("key"), "id"
    )
    left_df = spark.range(200).toDF("key")
    configure({"spark.sql.shuffle.partitions": "300"})
    hot_keys = joins.find_hot_keys(right_df, "key")
    assert sorted(hot_keys) == list(range(150))
    assert (
        joins.skew_safe_left_join(left_df, right_df, "key", hot_keys).count() == 60_050
    )

    # With few shuffle partitions, each holds so many of these keys that no single key causes skew.
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    configure({"spark.sql.shuffle.partitions": "8", **no_aqe_or_broadcast})
    assert joins.find_hot_keys(right_df, "key") == []
    assert (
        max_partition_share(joins.skew_safe_left_join(left_df, right_df, "key"))
        < 1.5 / 8
    )


def test_nulls_and_rare_values_are_not_hot_keys(spark):
    df = make_skewed_df(spark).replace("hot", None)
    assert joins.find_hot_keys(df, "key") == []
    assert joins.find_hot_keys(df.filter("key IS NULL"), "key") == []


def test_broadcasts_only_tables_within_row_limit(spark, as_on_a_cluster):
    def is_broadcast(limit: int) -> bool:
        right_df = joins.broadcast_if_small(spark.range(10), limit)
        return "BroadcastExchange" in get_physical_plan(
            spark.range(100).join(right_df, "id")
        )

    assert is_broadcast(limit=10)
    assert not is_broadcast(limit=9)


def test_does_not_broadcast_table_exceeding_text_size_limit(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_TEXT_LIMIT", 99)
    right_df = joins.broadcast_if_small(
        spark.range(10).withColumn("text", F.lit("ten bytes!"))
    )
    assert "BroadcastExchange" not in get_physical_plan(
        spark.range(100).join(right_df, "id")
    )


def test_point_in_time_join_includes_valid_from_and_excludes_valid_to(spark):
    def to_datetime(day: int | None) -> datetime | None:
        return day and datetime(2018, 1, day)

    versions_df = make_df(
        spark,
        "key string, version string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            ("k", "A", to_datetime(2), to_datetime(4)),
            ("k", "B", to_datetime(4), to_datetime(6)),
            ("k", "C", to_datetime(8), None),
        ],
    )
    expected = {None: None, 1: None, 2: "A", 4: "B", 5: "B", 6: None, 8: "C", 30: "C"}
    rows = [("k", day, to_datetime(day)) for day in expected]
    events_df = make_df(spark, "key string, day int, time timestamp_ntz", rows)
    joined_df = joins.point_in_time_join(events_df, versions_df, "key", "time", "left")
    assert collect_by_key(joined_df, "day", "version") == expected


def test_replicate_rows_spreads_copies_across_partitions(spark):
    df = make_df(
        spark,
        "name string, copy bigint",
        [("a", 1001), ("b", 1), ("c", 0), ("d", None)],
    )
    replicated_df = replicate_rows(df, "copy", chunk=10)
    assert collect_sorted_rows(replicated_df) == [
        *[("a", number) for number in range(1, 1002)],
        ("b", 1),
    ]
    assert max_partition_share(replicated_df) < 0.3


@pytest.mark.parametrize("limit", [1, 20, 1000])
def test_key_set_matches_semi_and_anti_joins_for_any_broadcast_limit(spark, limit):
    df = make_skewed_df(spark, 3000).replace("1", None)
    keys_df = make_skewed_df(spark, 300).replace("2", None)
    key_set = joins.KeySet(keys_df, "key", limit)
    assert collect_sorted_rows(key_set.matching(df)) == collect_sorted_rows(
        df.join(keys_df, "key", "semi")
    )
    assert collect_sorted_rows(key_set.others(df)) == collect_sorted_rows(
        df.join(keys_df, "key", "anti")
    )
