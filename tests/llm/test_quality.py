"""Test class separation and calibration of quality scores on held-out labels."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.corpus import is_held_out, read_table
from marketlens.llm.quality import fit_quality_model, with_quality_score
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.tables import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate deliberately low-quality text: uppercase with excessive punctuation."""
    return prose(seed, words).upper().replace(" ", "!!! ")


def stutter(seed: int, words: int) -> str:
    """Generate deliberately low-quality text by repeating each word four times."""
    return " ".join(word for word in prose(seed, words // 4).split() for _ in range(4))


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_documents_df(
            spark, [*[(junk, prose)[n % 2](n, 80) for n in range(60)], None]
        )
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scored_df = queries.document_quality(spark, large_sample_dir).where("held_out")
    results = scored_df.join(labels_df, "doc_id").toPandas()
    assert (results.predicted == results.quality).mean() > 0.95
    assert (results.predicted == (results.score >= 0.3)).all()
    assert results.score.mean() == pytest.approx(results.quality.mean(), abs=0.02)
    assert ((results.score - results.quality) ** 2).mean() < results.quality.var() / 3


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = queries.document_quality(spark, str(tmp_path))
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        queries.document_quality(spark, sample_dir)
    )


def test_repetitive_text_is_classified_as_low_quality(spark):
    generators = (junk, stutter, prose, prose)
    docs = make_documents_df(spark, [generators[n % 4](n, 80) for n in range(400)])
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 1)) for n in range(200)])
    )
    scores = collect_by_key(with_quality_score(docs, model), "doc_id", "score")
    assert all((scores[n] > 0.5) == (n % 4 > 1) for n in range(200, 400))


def test_ignores_invalid_labels_and_scores_every_text_in_full(spark, docs):
    edge_case_labels = [(0, 0), (1, None), (None, 1), (2, 7), (60, 0), (999, 1)]
    model = fit_quality_model(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)] + edge_case_labels
        ),
    )
    texts = [
        prose(99, 200),
        junk(99, 200),
        prose(98, 2000) + junk(98, 200_000),
        None,
        "",
    ]
    scored_df = with_quality_score(
        with_conflicting_columns(make_documents_df(spark, texts)), model
    )
    scores = collect_by_key(scored_df, "doc_id", "score")
    assert scores[0] > 0.8
    assert max(scores[1], scores[2]) < 0.3
    assert 0 < scores[3] == scores[4] < 1
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS) - {
        "score",
        "gain",
    }


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0.05), (1, 0.95)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, docs, label, expected
):
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [(n, label) for n in range(18)])
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(with_quality_score(docs, model), "score")
    ]
    assert scores == pytest.approx([expected] * 61, abs=1e-3)
    assert with_quality_score(make_documents_df(spark, []), model).isEmpty()
