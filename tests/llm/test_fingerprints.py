"""Tests that fingerprints depend only on lexicon terms and estimate Jaccard similarity."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from marketlens.llm.fingerprints import fit_lexicon, estimate_jaccard, with_fingerprints
from marketlens.llm.words import hash_words
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
    split_words,
)
from tests.tables import make_df

BAND = (1.0, 5.0)
CORPUS = [*[f"the {prose(n, 300)} only{n}" for n in range(200)], None, "", "the", "the"]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(
        with_conflicting_columns(make_documents_df(spark, CORPUS)).repartition(3), BAND
    )


@pytest.fixture(scope="module")
def terms() -> dict[str, float]:
    texts = {text or "" for text in CORPUS}
    doc_frequencies = Counter(word for text in texts for word in set(split_words(text)))
    idf = {
        word: math.log(len(texts) / count) for word, count in doc_frequencies.items()
    }
    return {word: value for word, value in idf.items() if BAND[0] <= value <= BAND[1]}


def test_lexicon_contains_corpus_terms_within_idf_band(lexicon, terms):
    hashes = hash_words(list(terms)).values.view(np.int64).tolist()
    expected = dict(zip(hashes, terms.values(), strict=True))
    assert collect_by_key(lexicon, "term", "idf") == pytest.approx(expected)
    assert not terms.keys() & {"the", "only1"}


def test_duplicate_texts_do_not_change_lexicon(spark, lexicon):
    docs = (
        make_documents_df(spark, [*CORPUS, *[CORPUS[0]] * 102])
        .select("text")
        .repartition(5)
    )
    assert collect_by_key(fit_lexicon(docs, BAND), "term", "idf") == collect_by_key(
        lexicon, "term", "idf"
    )


def test_fingerprint_ignores_order_case_repeats_and_out_of_band_words(
    spark, lexicon, terms
):
    words = split_words(CORPUS[0])
    shuffled = ", ".join(sorted(words * 2)).upper() + " the only7 unheard"
    extended = f"{CORPUS[0]} {min(terms.keys() - set(words))}"
    docs = make_documents_df(spark, [CORPUS[0], shuffled, extended])
    fingerprints = collect_by_key(
        with_fingerprints(docs, lexicon), "doc_id", "fingerprint"
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


def test_texts_without_lexicon_terms_match_only_duplicates(spark, lexicon):
    docs = make_documents_df(spark, [None, "", "the", "the", "only1"])
    fingerprints = collect_by_key(
        with_fingerprints(docs, lexicon), "doc_id", "fingerprint"
    )
    assert (fingerprints[0], fingerprints[2]) == (fingerprints[1], fingerprints[3])
    assert len(set(fingerprints.values())) == 3


@pytest.mark.parametrize("kept", [0, 100, 200, 290, 300])
def test_estimate_approximates_exact_jaccard_similarity(spark, lexicon, terms, kept):
    pairs = [
        (prose(n, 300), f"{prose(n, kept)} {prose(n + 999, 300 - kept)}")
        for n in range(100)
    ]
    column_map = {"first": "text", "second": "other"}
    fingerprinted = with_fingerprints(
        make_df(spark, "text string, other string", pairs), lexicon, column_map
    )
    estimates = [
        value
        for (value,) in collect_sorted_rows(
            fingerprinted.select(estimate_jaccard("first", "second"))
        )
    ]
    term_sets = [[terms.keys() & split_words(text) for text in pair] for pair in pairs]
    exact_similarities = [len(x & y) / len(x | y) for x, y in term_sets]
    assert np.mean(estimates) == pytest.approx(np.mean(exact_similarities), abs=0.05)


def test_text_with_one_third_replaced_rarely_scores_as_unrelated(spark, lexicon):
    pairs = [
        (prose(n, 300), f"{prose(n, 200)} {prose(n + 9999, 100)}") for n in range(1000)
    ]
    column_map = {"first": "text", "second": "other"}
    fingerprinted = with_fingerprints(
        make_df(spark, "text string, other string", pairs), lexicon, column_map
    )
    estimates = np.array(
        collect_sorted_rows(fingerprinted.select(estimate_jaccard("first", "second")))
    )
    assert (estimates < 0.1).mean() < 0.005
    assert estimates.std() < 0.14


@pytest.mark.parametrize(("exact", "near"), [(150, 0), (75, 75), (0, 150)])
def test_detects_duplicates_that_make_up_one_third_of_corpus(spark, exact, near):
    original = prose(999, 300)
    unrelated = [prose(n, 300) for n in range(300)]
    duplicates = [original] * exact + [
        f"{prose(999, 295)} {prose(n + 5000, 5)}" for n in range(near)
    ]
    skewed_lexicon = fit_lexicon(make_documents_df(spark, [*unrelated, *duplicates]))
    rows = [
        (text, original, f"{prose(999, 200)} {prose(n, 100)}", unrelated[n])
        for n, text in enumerate(duplicates)
    ]
    texts = make_df(
        spark, "copy string, original string, edited string, stranger string", rows
    )
    fingerprinted = with_fingerprints(
        texts, skewed_lexicon, {f"of_{name}": name for name in texts.columns}
    )
    score_columns = [
        estimate_jaccard("of_copy", f"of_{name}").alias(name)
        for name in texts.columns[1:]
    ]
    estimates = fingerprinted.select(score_columns).toPandas()
    assert estimates.original.min() > 0.8
    assert estimates.edited.min() > 0.2
    assert estimates.edited.mean() < 0.8
    assert estimates.stranger.mean() < 0.1


def test_repetitive_near_duplicates_match_when_edit_contributes_most_terms(spark):
    line = prose(999, 40, "bb")
    unrelated = [" ".join(f"word{7 * n + k}" for k in range(60)) for n in range(300)]
    near_duplicates = [f"{line} " * 5 + f"only{n}" for n in range(150)]
    skewed_lexicon = fit_lexicon(
        make_documents_df(spark, [*unrelated, *near_duplicates])
    )
    pairs = [
        (text, f"{line} " * 3 + unrelated[n]) for n, text in enumerate(near_duplicates)
    ]
    column_map = {"first": "text", "second": "other"}
    fingerprinted = with_fingerprints(
        make_df(spark, "text string, other string", pairs), skewed_lexicon, column_map
    )
    assert (
        np.array(
            collect_sorted_rows(
                fingerprinted.select(estimate_jaccard("first", "second"))
            )
        )
        > 0
    ).mean() > 0.95


def test_texts_are_comparable_regardless_of_lexicon_coverage(spark, lexicon, terms):
    known = sorted(terms)[:100]
    unknown = [f"unheard{n}" for n in range(100)]
    texts = [" ".join(known[:count] + unknown[count:]) for count in range(101)]
    pairs = make_df(spark, "text string, other string", list(pairwise(texts)))
    fingerprinted = with_fingerprints(
        pairs, lexicon, {"first": "text", "second": "other"}
    )
    assert (
        np.min(
            collect_sorted_rows(
                fingerprinted.select(estimate_jaccard("first", "second"))
            )
        )
        > 0.8
    )


def test_joined_and_broadcast_lexicons_produce_same_secondary_signatures(
    spark, lexicon, terms
):
    texts = [
        "the unheard",
        "Unheard, the",
        f"the unheard {min(terms)}",
        CORPUS[0],
        "?!",
        None,
    ]
    docs = make_documents_df(spark, texts)
    fingerprints = collect_by_key(
        with_fingerprints(docs, lexicon, broadcast_limit=0), "doc_id", "fingerprint"
    )
    assert fingerprints == collect_by_key(
        with_fingerprints(docs, lexicon), "doc_id", "fingerprint"
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == 5


def test_joined_and_broadcast_lexicons_produce_same_rows(spark, lexicon, terms):
    long_text = "the " * 500_000 + min(terms)
    docs = with_conflicting_columns(
        make_documents_df(spark, [long_text, min(terms), *CORPUS[-9:]])
    )
    broadcast_result = with_fingerprints(docs, lexicon)
    assert collect_sorted_rows(
        with_fingerprints(docs, lexicon, broadcast_limit=0)
    ) == collect_sorted_rows(broadcast_result)
    assert get_preserved_columns(broadcast_result) == set(CONFLICTING_COLUMNS)
    fingerprints = collect_by_key(broadcast_result, "doc_id", "fingerprint")
    assert fingerprints[0] == fingerprints[1]


def test_empty_input_produces_usable_empty_lexicon(spark):
    lexicon = fit_lexicon(make_documents_df(spark, []))
    assert lexicon.isEmpty()
    assert with_fingerprints(make_documents_df(spark, []), lexicon).isEmpty()
    assert (
        with_fingerprints(make_documents_df(spark, ["a b"]), lexicon)
        .first()
        .fingerprint
    )
