"""Tests that spaced seeds find the same overlaps as a brute-force search over all alignments."""

import random
from itertools import combinations

import pytest

from marketlens.llm import decontamination, queries
from marketlens.llm.corpus import read_table
from marketlens.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    decontaminate,
    find_overlaps,
)
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    prose,
    replace_words,
    with_conflicting_columns,
    split_words,
)
from tests.tables import make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def overlaps_by_brute_force(doc: list[str], item: list[str]) -> list[tuple]:
    overlaps = []
    for shift in range(-len(item), len(doc)) if len(item) >= 8 else ():
        matches = {
            n
            for n, word in enumerate(item)
            if n >= -shift and doc[n + shift :][:1] == [word]
        }
        windows = [matches & set(range(start, start + 13)) for start in matches]
        if covered := set().union(
            *[window for window in windows if len(window) >= min(11, len(item))]
        ):
            overlaps.append(
                (min(covered) + shift, min(covered), max(covered) - min(covered) + 1)
            )
    return overlaps


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(3)
    items = [prose(n, n) for n in (7, 8, 10, 12, 14, 25, 40)]
    texts = []
    for i in range(120):
        edited_words = replace_words(
            rng.choice(items), *rng.sample(range(40), rng.randint(0, 9))
        ).split()
        excerpt = " ".join(edited_words[rng.choice([0, 0, 2]) :])
        texts.append(
            f"{prose(100 + i, rng.choice([0, 20]))} {excerpt} {prose(300, i % 3)}"
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in overlaps_by_brute_force(split_words(text), split_words(item))
    ]
    actual = find_overlaps(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert 30 < len(expected) < 100
    assert collect_sorted_rows(actual) == sorted(expected)


def test_window_matches_with_two_substitutions_but_not_three(spark):
    item = prose(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = make_documents_df(
        spark, [replace_words(item, *positions) for positions in substitutions]
    )
    actual = find_overlaps(docs, make_df(spark, ITEMS_SCHEMA, [(0, item)]))
    assert collect_sorted_rows(actual, "doc_id") == [(doc_id,) for doc_id in range(78)]


def test_template_shared_by_many_items_needs_one_comparison_per_hit(spark, monkeypatch):
    template = prose(1, 20)
    comparison_counts = []
    original_verify = decontamination._verified

    def spy_verify(hits, items, rule):
        comparison_counts.append(hits.join(items, "seed").count())
        return original_verify(hits, items, rule)

    monkeypatch.setattr(decontamination, "_verified", spy_verify)
    items = [(n, f"{template} {prose(100 + n, 20)}") for n in range(300)]
    docs = make_documents_df(
        spark, [prose(2, 50), *[f"{prose(n, 9)} {template}" for n in range(300)]]
    )
    assert collect_sorted_rows(
        decontaminate(docs, make_df(spark, ITEMS_SCHEMA, items)), "doc_id"
    ) == [(0,)]
    assert sum(comparison_counts) <= 300 * 20 * len(OverlapRule.masks)


def test_hit_unconfirmed_by_first_item_is_checked_against_remaining_items(spark):
    items = [f"{prose(1, 9)} {prose(10 + n, 4)}" for n in range(4)]
    substitutions = [*combinations(range(9, 13), 2), *combinations(range(9, 13), 3)]
    texts = [
        replace_words(item, *positions) for item in items for positions in substitutions
    ]
    expected = [
        (doc_id,)
        for doc_id, text in enumerate(texts)
        if not any(
            overlaps_by_brute_force(split_words(text), split_words(item))
            for item in items
        )
    ]
    actual = decontaminate(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert len(expected) == 16
    assert collect_sorted_rows(actual, "doc_id") == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=("1111111",))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    first_item = prose(1, 20)
    second_item = prose(2, 30)
    items = [
        (5, first_item),
        (5, first_item),
        (9, first_item),
        (None, second_item),
        (1, None),
        (2, ""),
    ]
    benchmark = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items))
    long_text = prose(3, 300_000) + "\n" + first_item.upper().replace(" ", ", ")
    halves = [" ".join(first_item.split()[start : start + 10]) for start in (0, 10)]
    rows = [
        (0, long_text),
        (1, None),
        (2, ""),
        *[(3, f"{first_item} {second_item}")] * 2,
        (None, first_item),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", [*rows, *enumerate(halves, 4)])
    )

    assert collect_sorted_rows(
        build_contamination_report(docs, find_overlaps(docs, benchmark))
    ) == [
        (None, False, 0, None, 0),
        (0, True, 1, 5, 20),
        *[(doc_id, False, 0, None, 0) for doc_id in (1, 2)],
        *[(3, True, 2, None, 30)] * 2,
        *[(doc_id, False, 0, None, 0) for doc_id in (4, 5)],
    ]
    clean_rows = [row for row in collect_sorted_rows(docs) if row[0] not in (0, 3)]
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == clean_rows


def test_handles_empty_documents_or_benchmark(spark):
    text = prose(1, 20)
    assert (
        decontaminate(
            make_documents_df(spark, [text]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert decontaminate(
        make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, text)])
    ).isEmpty()


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    def load_normalized_texts(table: str, key: str) -> dict[int, str]:
        rows = collect_sorted_rows(read_table(spark, sample_dir, table), key, "text")
        return {key: " ".join(split_words(text)) for key, text in rows}

    items = load_normalized_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
    ]
    report = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(report, "doc_id", "contaminated") == expected
