"""Tests that each corpus pipeline stage is applied to the full output of the previous stage."""

import pytest

import corpus_pipeline
from marketlens.storage.scratch import materialize_as_parquet
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    prose,
    replace_words,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_ITEM = prose(999, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = make_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM), (None, None)]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_documents(spark, folder):
    lang_source_pairs = [
        (("aa", "bb")[n % 2], ("web", None)[n // 20]) for n in range(40)
    ]
    clean = [
        (n, prose(n, 200, lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    unidentifiable = [
        (40, None, "aa", "web"),
        (41, "", None, "web"),
        (42, "1 2 3", "aa", None),
    ]
    duplicates = [
        (43, clean[0][1], None, "web"),
        *[(44, replace_words(clean[1][1], 99), "bb", "web")] * 2,
    ]
    contaminated = (
        45,
        f"{prose(45, 100_000)} {replace_words(BENCHMARK_ITEM, 5, 17)}",
        "aa",
        "web",
    )
    docs = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*clean, *unidentifiable, *duplicates, contaminated],
        )
    )

    ids_by_stage, input_columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize_as_parquet(stage(spark, docs, folder), name)
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage[:3] == [
        [*range(40), 43, 44, 44, 45],
        [*range(40), 45],
        list(range(40)),
    ]
    # The first source's 5/7 share of 40 equal-sized documents rounds to 29.
    assert sum(doc_id < 20 for doc_id in ids_by_stage[3]) == 29
    assert len(ids_by_stage[3]) == 40
    assert ids_by_stage[4] == ids_by_stage[3]
    assert len(set(collect_sorted_rows(docs, "shard", "slot"))) == 40
    assert get_preserved_columns(docs) == set(CONFLICTING_COLUMNS) - {"shard", "slot"}


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty()
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
