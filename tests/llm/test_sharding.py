"""Test weighted shard assignment and minimal data movement when the shard tree changes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.sharding import ShardTree, with_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.tables import make_df

NUM_KEYS = 60_000

# Region 0 holds shards 0 to 5, and its rack 0 holds shards 0 to 2.
TREE = ShardTree.even(regions=2, racks=2, shards=3)


def measure_shard_movement(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> tuple[set, set, float]:
    """Return the source shards, the destination shards and the fraction of rows that move."""
    assignments_df = spark.range(NUM_KEYS).select(
        *[tree.shard_of(F.col("id")) for tree in (old_tree, new_tree)]
    )
    moves = collect_sorted_rows(
        assignments_df.toDF("old", "new")
        .filter("old != new")
        .groupBy("old", "new")
        .count()
    )
    old_shards, new_shards, counts = zip(*moves, strict=True)
    return set(old_shards), set(new_shards), sum(counts) / NUM_KEYS


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        ("eu", "a", 7): 1,
        ("eu", "a", 3): 2,
        ("eu", "b", 0): 4,
        ("us", "a", 9): 3,
    }
    tree = ShardTree.of(weights | {("us", "b", 1): 0})
    counts_df = spark.range(NUM_KEYS).groupBy(tree.shard_of(F.col("id"))).count()
    expected = {path[-1]: NUM_KEYS * weight / 10 for path, weight in weights.items()}
    assert dict(collect_sorted_rows(counts_df)) == pytest.approx(expected, rel=0.04)


@pytest.mark.parametrize(
    ("place", "donors", "share"),
    [
        (("region-0", "rack-0"), 3, 1 / 16),
        (("region-0", "new"), 6, 1 / 14),
        (("new", "new"), 12, 1 / 13),
    ],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, place, donors, share):
    expected = set(range(donors)), {12}, pytest.approx(share, rel=0.05)
    assert measure_shard_movement(spark, TREE, TREE.grown(*place)) == expected


def test_reweighting_moves_rows_only_between_subtree_and_siblings(spark):
    rack = ("region-0", "rack-0")
    expected_upweighted = {3, 4, 5}, {0, 1, 2}, pytest.approx(1 / 12, rel=0.05)
    assert (
        measure_shard_movement(spark, TREE, TREE.reweighted(rack, 6))
        == expected_upweighted
    )
    expected_drained = {0, 1, 2}, {3, 4, 5}, pytest.approx(1 / 4, rel=0.05)
    assert (
        measure_shard_movement(spark, TREE, TREE.reweighted(rack, 0))
        == expected_drained
    )


def test_rejects_duplicate_shard_ids_and_zero_total_weight(spark):
    with pytest.raises(ValueError, match="unique"):
        ShardTree.of({("a", "a", 1): 1, ("b", "b", 1): 1})
    with pytest.raises(ValueError, match="weight"):
        ShardTree.of({("a", "a", 1): 0}).shard_of(F.lit(1))


def test_edge_case_rows_get_contiguous_slots_and_are_partitioned_by_shard(
    spark, tmp_path
):
    rows = [(None, "x"), (1, None), (2, ""), (3, "w" * 3_000_000), *[(4, "same")] * 100]
    rows += [(doc_id, "text") for doc_id in range(5, 200)]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    sharded_df = with_shards(docs, TREE)
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert get_preserved_columns(sharded_df) == set(CONFLICTING_COLUMNS) - {
        "shard",
        "slot",
    }

    write_shards(with_shards(docs.repartition(5), TREE), f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 12
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), *columns
    ) == collect_sorted_rows(sharded_df, *columns)


def test_document_shards_reports_byte_sizes_and_adds_one_shard(spark, tmp_path):
    make_documents_df(spark, [None, "é", *["a"] * 2000]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.document_shards(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32")[:2] == [
        (0, 16, 0),
        (1, 18, 235179326),
    ]
    assert {shard for (shard,) in collect_sorted_rows(result_df, "shard")} == set(
        range(40)
    )
    assert set(
        collect_sorted_rows(result_df.filter("shard != grown_shard"), "grown_shard")
    ) == {(40,)}


def test_empty_input_returns_no_rows(spark):
    assert with_shards(make_documents_df(spark, []), TREE).isEmpty()
