"""Tests that distributed row numbers, ntiles and medians match a single-partition sort."""

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import ranking
from tests.comparison import collect_by_key, max_partition_share, collect_sorted_rows
from tests.tables import make_df

MEASURES = ("tied", "spread", "huge", "sparse")


def make_measures_df(spark, num_rows: int, key_start: str = ""):
    rng = Random(num_rows)
    rows = [
        (
            f"{key_start}{rng.choice('0aZéｚ😀')}{rng.random()}",
            1 if rng.random() < 0.9 else rng.randrange(95, 105),
            4990 if rng.random() < 0.4 else rng.randrange(-300, 9000),
            rng.choice([-1, 1]) * (2**62 - rng.randrange(3)),
            rng.choice([None, None, 0, 7]),
        )
        for _ in range(num_rows)
    ]
    return make_df(
        spark, "key string, " + ", ".join(f"{name} bigint" for name in MEASURES), rows
    )


def assert_matches_builtin_ntile(df, num_tiles: int):
    def builtin_ntile(name: str):
        window = Window.partitionBy(F.isnull(name)).orderBy(name, "key")
        return F.when(F.isnotnull(name), F.ntile(num_tiles).over(window))

    measures = {f"{name}_tile": F.col(name) for name in MEASURES}
    expected_df = df.withColumns(
        {f"{name}_tile": builtin_ntile(name) for name in MEASURES}
    )
    assert collect_sorted_rows(
        ranking.with_ntiles(df, measures, "key", num_tiles)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 5), (1, 5), (3, 5), (7, 5), (2003, 5), (50, 12)]
)
def test_ntiles_match_builtin(spark, count, tiles):
    assert_matches_builtin_ntile(make_measures_df(spark, count), tiles)


def test_ntiles_match_builtin_when_ties_exceed_single_task_limit(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 100)
    assert_matches_builtin_ntile(make_measures_df(spark, 3001, key_start="person-"), 5)


def test_row_number_spreads_skewed_group_across_partitions(spark, as_on_a_cluster):
    group = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 7)
    df = spark.range(20_000, numPartitions=4).withColumns(
        {"group": group, "tie": F.lit(1)}
    )
    ranked_df = ranking.with_row_number(df, ["tie", F.desc("id")], within=["group"])

    group_window = Window.partitionBy("group")
    expected_df = df.withColumns(
        {
            "position": F.row_number().over(group_window.orderBy(F.desc("id"))),
            "out_of": F.count("*").over(group_window),
        }
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)
    assert max_partition_share(ranked_df) < 0.15


def test_medians_are_exact(spark):
    rng = Random(1)
    groups = {
        "odd": [rng.uniform(-5, 5) for _ in range(101)],
        "even": [rng.uniform(-5, 5) for _ in range(100)],
        "tied": [2.0] * 50 + [3.0] * 50,
        "single": [4.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "name string, value double", [*rows, ("no values", None)])
    medians_df = ranking.exact_medians(
        df.withColumn("any", F.lit(0)), "name", "value", "any"
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert collect_by_key(medians_df, "name", "median") == expected


@pytest.mark.parametrize("within", [[], ["tied"]])
def test_exclusive_cumsum_matches_window_sum_without_partition_skew(
    spark, as_on_a_cluster, within
):
    df = make_measures_df(spark, 5000)
    expected_cumsum = F.sum("spread").over(
        Window.partitionBy(*within).orderBy("key")
    ) - F.col("spread")
    cumsum_df = ranking.with_exclusive_cumsum(df, "spread", ["key"], within)
    assert collect_sorted_rows(cumsum_df) == collect_sorted_rows(
        df.withColumn("total_before", expected_cumsum)
    )
    assert max_partition_share(cumsum_df) < 0.2
