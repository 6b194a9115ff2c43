"""Weighted word shingling, probability Jaccard similarity and ProbMinHash sketches.

The similarity follows Moulton and Jiang (2018) and reduces to the standard Jaccard index when all
weights are equal. It is estimated with ProbMinHash (Ertl, 2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from marketlens.llm.words import (
    HASH_BASE,
    Ragged,
    hash_patterns,
    hash_segments,
    hash_words,
    is_not_space,
    splitmix64,
)

# Low bits of a 64-bit hash that select the register. The remaining bits set the waiting time.
REGISTER_BITS = 24

# Prevents floating-point error from rejecting a pair exactly at the threshold.
TOLERANCE = 1e-9


def weighted_shingles(texts: Sequence[str], width: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct ``width``-word shingles, with weights that sum to 1 per text.

    Words are split on whitespace only, so a copy corrupted with symbols never replaces its clean
    original. A shingle that occurs n times has weight 1 + ln(n), so a repeated line cannot
    dominate. A text shorter than ``width`` words yields a single shingle, or none if it is blank.
    """
    words = hash_words(texts, is_not_space)
    padded, positions = words.padded(width)
    hashes = splitmix64(hash_patterns(padded, range(width))[positions])
    is_complete = padded[positions + width - 1] != 0
    is_first = padded[positions - 1] == 0
    shingles = Ragged(hashes, words.bounds).take(np.flatnonzero(is_complete | is_first))
    shingles, counts = shingles.distinct()
    weights = 1 + np.log(counts)
    text_indices = shingles.owners()
    return shingles, weights / np.bincount(text_indices, weights)[text_indices]


def compute_sketches(shingles: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute a ProbMinHash sketch of ``size`` registers for each text.

    Two sketches match in a given register with probability equal to the similarity of their texts.
    Each shingle is a Poisson process with its weight as the rate. Each arrival is assigned to a
    random register, which stores the shingle that arrived first. A shingle stops once its arrival
    time passes the maximum over its text's registers, so in a long text most shingles need only
    one or two arrivals.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * size, np.inf)
    sketches = np.zeros(n_texts * size, np.uint64)
    elements = shingles.values
    text_indices = shingles.owners()
    last_times = np.zeros(len(weights))
    n_arrivals = 0
    while len(elements):
        arrival_indices = np.arange(n_arrivals, max(2 * n_arrivals, 1), dtype=np.uint64)
        hashes = splitmix64(elements + arrival_indices[:, None] * HASH_BASE)
        uniform = ((hashes >> REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - REGISTER_BITS
        )
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        register_offsets = ((hashes & (2**REGISTER_BITS - 1)) * size) >> REGISTER_BITS
        registers = (text_indices * size + register_offsets.view(np.int64)).ravel()

        np.minimum.at(min_times, registers, times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times.ravel())
        sketches[registers[min_indices]] = elements[min_indices % len(elements)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_indices]
        )
        elements = elements[active]
        text_indices = text_indices[active]
        weights = weights[active]
        last_times = times[-1, active]
        n_arrivals = n_arrivals + len(arrival_indices)
    return sketches.reshape(n_texts, size)


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each sketch to an LSH bucket key."""
    starts = np.arange(0, sketches.size, sketches.shape[1] // bands)
    keys = hash_segments(sketches.ravel(), starts).reshape(-1, bands)
    return (keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


def probability_jaccard(weights_a: np.ndarray, weights_b: np.ndarray) -> float:
    """Compute the similarity of two texts from their weights on the shingles they share."""
    order = np.argsort(weights_a / weights_b)
    weights_a = weights_a[order]
    weights_b = weights_b[order]
    mass_above_a = 1 - np.cumsum(weights_a)
    mass_below_b = 1 - weights_b.sum() + np.cumsum(weights_b)
    return float(np.sum(1 / (mass_above_a / weights_a + mass_below_b / weights_b)))


def find_spanning_edges(
    shingles: Ragged, weights: np.ndarray, class_ids: Sequence[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of ``class_ids`` pairs connecting all texts that meet the threshold.

    The first text is compared with all others in one vectorized pass, followed by each text
    outside its cluster.
    """
    non_empty = np.flatnonzero(shingles.lengths())
    starts = shingles.bounds[non_empty]
    stops = shingles.bounds[non_empty + 1]
    class_ids = np.array(class_ids)[non_empty]
    min_similarity = threshold - TOLERANCE
    vocabulary, vocab_indices = np.unique(shingles.values, return_inverse=True)
    for i, span in enumerate(map(slice, starts, stops)):
        if i and class_ids[i] == class_ids[0]:
            continue
        query_weights = np.bincount(
            vocab_indices[span], weights[span], len(vocabulary)
        )[vocab_indices]
        # Given total weights x and y on shared shingles, similarity is at most 1 / (1/x + 1/y - 1).
        x = np.add.reduceat(query_weights, starts)
        y = np.add.reduceat(weights * (query_weights > 0), starts)
        is_candidate = (
            (x > 0)
            & (x * y >= min_similarity * (x + y - x * y))
            & (class_ids != class_ids[i])
        )
        for j in np.flatnonzero(is_candidate):
            if class_ids[j] == class_ids[i]:
                continue
            shared = starts[j] + np.flatnonzero(query_weights[starts[j] : stops[j]])
            if (
                probability_jaccard(query_weights[shared], weights[shared])
                >= min_similarity
            ):
                yield int(class_ids[i]), int(class_ids[j])
                class_ids[class_ids == class_ids[j]] = class_ids[i]
