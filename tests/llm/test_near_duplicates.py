"""Test sketches, exact similarity, connected components and clustering against brute force."""

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import components, near_duplicates, probminhash
from marketlens.llm.components import connected_components
from marketlens.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from marketlens.llm.words import HASH_BASE, splitmix64
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    prose,
    shingle_weights,
    probability_jaccard,
    replace_words,
    with_conflicting_columns,
)
from tests.tables import make_df

REPETITIVE_TEXT = st.lists(st.sampled_from("aab"), min_size=1, max_size=40).map(
    " ".join
)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


@given(REPETITIVE_TEXT, REPETITIVE_TEXT)
def test_edge_is_emitted_only_when_similarity_meets_threshold(text_a, text_b):
    similarity = probability_jaccard(shingle_weights(text_a), shingle_weights(text_b))
    weighted = probminhash.weighted_shingles([text_a, "", text_b], 5)
    assert not list(
        probminhash.find_spanning_edges(*weighted, [7, 8, 9], similarity + 1e-6)
    )
    assert list(probminhash.find_spanning_edges(*weighted, [7, 8, 9], similarity)) == [
        (7, 9)
    ] * (similarity > 0)


def test_early_stopping_does_not_change_sketch():
    texts = ["one", prose(1, 9), "a b " * 30 + prose(2, 400)]
    num_registers = 16
    shingles, weights = probminhash.weighted_shingles(texts, 5)
    sketches = probminhash.compute_sketches(shingles, weights, num_registers)
    for sketch, (start, stop) in zip(sketches, pairwise(shingles.bounds), strict=True):
        elements = shingles.values[start:stop]
        draws = splitmix64(
            elements + np.arange(1000, dtype=np.uint64)[:, None] * HASH_BASE
        )
        arrival_times = (
            -np.log(((draws >> 24) + 0.5) / 2**40).cumsum(axis=0) / weights[start:stop]
        )
        registers = (draws % 2**24) * num_registers >> 24
        min_indices = [
            np.where(registers == n, arrival_times, np.inf).min(axis=0).argmin()
            for n in range(num_registers)
        ]
        assert sketch.tolist() == elements[min_indices].tolist()


@pytest.mark.parametrize(
    "pair",
    [
        (prose(1, 100), replace_words(prose(1, 100), 20, 60)),
        ("a b " * 200 + prose(1, 12), "a b " * 3 + prose(1, 12)),
        (prose(1, 100), prose(2, 100)),
    ],
    ids=["edited", "reweighted", "unrelated"],
)
def test_register_match_rate_approximates_probability_jaccard(pair):
    sketch_a, sketch_b = probminhash.compute_sketches(
        *probminhash.weighted_shingles(pair, 5), 8000
    )
    similarity = probability_jaccard(*map(shingle_weights, pair))
    assert (sketch_a == sketch_b).mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, task_links):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-50, 150)),
        *[(300, leaf) for leaf in range(200, 301)],
        (999, 999),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(50)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), task_links
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_by_key(
        components_df, "node", "component"
    ) == reference_connected_components(nodes, edges)


def test_star_graphs_centered_on_min_id_converge_in_one_pass(spark, monkeypatch):
    passes, original_leaders = [], components._leaders

    def leaders_spy(edges, passes_done):
        passes.append(passes_done)
        return original_leaders(edges, passes_done)

    monkeypatch.setattr(components, "_leaders", leaders_spy)
    edges_df = make_df(
        spark, "a bigint, b bigint", [(leaf % 3, leaf) for leaf in range(3, 6000)]
    )
    components_df = connected_components(edges_df, task_links=0)
    assert collect_by_key(components_df, "node", "component") == {
        node: node % 3 for node in range(6000)
    }
    assert passes == [0]


@pytest.mark.parametrize("block_rows", [3, 128])
def test_clusters_match_all_pairs_comparison(spark, block_rows):
    rng = random.Random(2)
    original = prose(1, 90)
    passage = prose(2, 80)
    variants = [
        replace_words(original, *rng.sample(range(90), n % 4), tag=n) for n in range(70)
    ]
    boilerplate = [f"{passage} {prose(100 + n, rng.randint(8, 30))}" for n in range(50)]
    sliding_windows = [
        " ".join(prose(3, 400).split()[n : n + 100]) for n in range(0, 300, 9)
    ]
    texts = [
        *variants,
        *boilerplate,
        *sliding_windows,
        *[prose(200 + n, 50) for n in range(20)],
    ]
    rng.shuffle(texts)
    weights = list(map(shingle_weights, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]

    settings = NearDuplicateSettings(block_rows=block_rows)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts).repartition(3), settings
    )
    assert collect_by_key(
        clusters_df, "doc_id", "class_id"
    ) == reference_connected_components(range(len(texts)), edges)


def test_large_clusters_and_boilerplate_need_about_one_comparison_per_document(
    spark, monkeypatch
):
    original = prose(1, 300)
    passage = prose(2, 100)
    tile_row_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    variants = [replace_words(original, n % 300, tag=n) for n in range(2000)]
    boilerplate = [f"{passage} {prose(100 + n, 40)}" for n in range(2000)]
    docs = make_documents_df(spark, [*variants, *boilerplate, *[original] * 2000])
    assert drop_near_duplicates(docs).count() == 2001
    assert sum(tile_row_counts) < 5000


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = prose(1, 150_000)
    prefix = prose(2, 3000)
    texts = [
        None,
        "",
        " ",
        " ",
        "\n",
        "Two words",
        "two\t WORDS",
        long_text,
        replace_words(long_text, 5),
    ]
    texts += [f"{prefix} {prose(3, 3000)}", f"{prefix} {prose(4, 3000)}", "Two | words"]
    rows = [*enumerate(texts), (5, texts[5]), (6, texts[6]), (None, texts[5])]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    clusters = collect_sorted_rows(cluster_near_duplicates(docs), "doc_id", "class_id")
    assert [class_id for _, class_id in clusters] == [
        0,
        0,
        2,
        2,
        4,
        5,
        5,
        5,
        5,
        7,
        7,
        9,
        10,
        11,
    ]
    expected = [row for row in collect_sorted_rows(docs) if row[0] not in (1, 3, 6, 8)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
