"""Tests for per-source target allocation and sampling with the reported inclusion probabilities."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.corpus import read_table
from marketlens.llm.mixing import (
    ADDED_COLUMNS,
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    with_copies,
    word_count,
)
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def make_weights_df(spark, *weights: tuple[str | None, float | None]):
    return make_df(spark, "source string, weight double", weights)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs = make_documents_df(spark, [None, "", " \t\n", "a\vb\fc\rd", "a\u00a0b \x1c"])
    sizes = collect_by_key(docs.withColumn("size", word_count()), "doc_id", "size")
    assert list(sizes.values()) == [0, 0, 0, 4, 2]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = make_df(
        spark, "source string", [(name,) for name in [None, "a", "é", "B", "a", "z"]]
    )
    weights = collect_by_key(
        assign_cyclic_weights(sources, [5, 2, 1]), "source", "weight"
    )
    assert weights == {"B": 5, "a": 2, "z": 1, "é": 5, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1,000 words, a is capped at 30. That raises b's target from 250 to 647, above its 300 cap.
    sources = ["a"] * 1 + ["b"] * 10 + [None] * 89
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, source, "w " * 10) for n, source in enumerate(sources)],
    )
    mix = with_copies(
        docs,
        make_weights_df(spark, ("a", 5), ("b", 1), ("b", 1), (None, 1), ("gone", 9)),
    )
    totals = mix.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    expected = [(None, 890, 670, 670, 1), ("a", 10, 30, 30, 3), ("b", 100, 300, 300, 3)]
    assert collect_sorted_rows(totals) == expected


def test_sampling_matches_unequal_inclusion_probabilities(spark):
    sizes = F.get(F.lit([5, 100, 2000]), (F.col("id") % 3).cast("int"))
    docs = (
        spark.range(30_000)
        .select("id", F.lit("s"), sizes)
        .toDF("doc_id", "source", "size")
    )
    mix = with_copies(
        docs, make_weights_df(spark, ("s", 1)), MixSettings(share=1.4), F.col("size")
    )
    groups = collect_sorted_rows(
        mix.groupBy("size", "inclusion").agg(F.avg("copies"), F.sum("taken"))
    )
    assert groups[0][1] < 0.25 < groups[1][1] < 0.4 < groups[2][1]
    for _, inclusion, avg_copies, _ in groups:
        assert avg_copies == pytest.approx(1 + inclusion, abs=0.015)
    assert sum(group[3] for group in groups) == pytest.approx(
        1.4 * 2105 * 10_000, abs=1000
    )


def test_sample_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    mix = queries.source_mix(spark, sample_dir)
    actual = mix.join(docs, "doc_id").toPandas()
    source_stats = actual.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert source_stats.target.sum() == pytest.approx(actual["size"].sum())
    assert actual.copies.between(0, 3).all()

    repartitioned_mix = with_copies(
        docs.repartition(7), assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    )
    assert collect_sorted_rows(repartitioned_mix, *mix.columns) == collect_sorted_rows(
        mix
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (0, "a", "x y"),
        (0, "a", "x y"),
        (None, "a", "z"),
        (1, "a", None),
        (2, "empty", ""),
    ]
    rows += [(3, "unweighed", "w " * 400_000), (4, "negative", "w"), (5, "null", "w")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    weights = make_weights_df(
        spark, ("a", 1), ("empty", 1), ("negative", -1), ("null", None)
    )
    mix = with_copies(docs, weights)
    assert [copies for _, copies in collect_sorted_rows(mix, "doc_id", "copies")] == [
        3
    ] * 4 + [0] * 4
    assert get_preserved_columns(mix) == set(CONFLICTING_COLUMNS) - set(ADDED_COLUMNS)
    expected = [row for row in collect_sorted_rows(docs)[:4] for _ in range(3)]
    assert collect_sorted_rows(mix_sources(docs, weights)) == expected


def test_empty_input_produces_empty_mix(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).isEmpty()
