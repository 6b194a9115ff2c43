"""Tests for language identification on held-out text and rejection of ambiguous text."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.compression import DictionarySettings
from marketlens.llm.corpus import is_held_out, read_table
from marketlens.llm.language import (
    OUTPUT_COLUMNS,
    fit_language_model,
    filter_identified,
    with_language,
)
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    make_documents_df,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.tables import make_df

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 30 + ["bb"] * 31 + ["cc"] * 20
    rows = [(n, prose(n, 100, lang), lang) for n, lang in enumerate(languages)]
    edge_cases = [
        rows[-1],
        (None, "x", "yy"),
        (100, None, "zz"),
        (101, "42", "zz"),
        (102, "text", None),
    ]
    return with_conflicting_columns(make_df(spark, SCHEMA, rows + edge_cases))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_language_of_held_out_documents(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, large_sample_dir)
        .join(labels, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == labels.count()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert held_out.rejected.mean() < 0.02
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        queries.document_languages(spark, sample_dir)
    )


def test_training_skips_rows_without_id_language_or_letters(model):
    assert list(model.dictionaries) == ["bb", "aa", "cc"]


def test_prediction_uses_full_text_and_length_does_not_reduce_margin(spark, model):
    texts = [prose(500, 300, lang) for lang in SYLLABLES]
    texts.append(prose(501, 5000, "aa") + prose(502, 300_000, "bb"))
    predictions = collect_by_key(
        with_language(make_documents_df(spark, texts), model), "doc_id", *OUTPUT_COLUMNS
    )
    assert [predictions[n][0] for n in range(4)] == ["aa", "bb", "cc", "bb"]
    assert not any(rejected for _, _, rejected in predictions.values())
    assert predictions[3][1] > 0.1


def test_rejects_degenerate_texts_and_breaks_ties_by_most_common_language(spark, model):
    predictions = with_language(
        make_documents_df(spark, [None, "", "12 + 3 … 😀", "q", "q"]), model
    )
    assert (
        collect_sorted_rows(predictions, *OUTPUT_COLUMNS)
        == [("bb", 0.0, True)] * 2 + [("und", 0.0, True)] * 3
    )


def test_preserves_input_columns_with_conflicting_names(spark, model):
    docs = with_conflicting_columns(make_documents_df(spark, [prose(600, 50), None]))
    assert get_preserved_columns(with_language(docs, model)) == set(
        CONFLICTING_COLUMNS
    ) - set(OUTPUT_COLUMNS)
    assert (
        collect_sorted_rows(filter_identified(docs, model))
        == collect_sorted_rows(docs)[:1]
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [("none", ("und", True)), ("aa", ("aa", False))]
)
def test_handles_models_with_zero_or_one_language(spark, labelled, lang, expected):
    model = fit_language_model(labelled.where(F.col("lang") == lang))
    predictions = with_language(make_documents_df(spark, [prose(700, 50)]), model)
    assert collect_sorted_rows(predictions, "lang_pred", "rejected") == [expected]
    assert with_language(make_documents_df(spark, []), model).isEmpty()


def test_training_enforces_dictionary_size_and_label_limits(labelled):
    small_model = fit_language_model(
        labelled, DictionarySettings(sample_rows=10, dictionary_bytes=900)
    )
    assert set(map(len, small_model.dictionaries.values())) == {900}
    with pytest.raises(ValueError, match="max_labels"):
        fit_language_model(labelled, DictionarySettings(max_labels=2))
