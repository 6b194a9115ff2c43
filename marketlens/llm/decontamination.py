"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A seed is a hash of the words selected by a mask that skips some positions. Benchmark and document
seeds are joined, and each hit is verified by comparing the surrounding words. A size-bounded Bloom
filter drops almost all non-matching document seeds before the join, with no false negatives.
Words are runs of letters and digits, and matching ignores case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty, exclude_documents
from marketlens.llm.tasks import (
    Batches,
    matrix_to_list_array,
    slice_batches,
    map_batches,
)
from marketlens.llm.words import hash_patterns, hash_words
from marketlens.operators.joins import join_summary
from marketlens.operators.rows import get_min_row_per_key, with_pushdown_barrier
from marketlens.storage.scratch import materialize_as_parquet, materialize

# The Bloom filter derives its three probes from bit ranges of the seed, and uses at most 32 MB.
PROBE_SHIFTS = (36, 18, 0)
FILTER_BITS_PER_SEED = 256
MAX_FILTER_BITS = 2**28


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if at least ``matches`` of ``window`` aligned words are equal.

    An item with fewer than ``matches`` words must match in full. An item shorter than every mask
    (under eight words by default) is too short to indicate contamination and never matches. To
    avoid false negatives, every allowed substitution pattern must leave at least one mask matching.
    """

    window: int = 13
    matches: int = 11
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self) -> None:
        if any(
            len(mask) > self.window or mask != mask.strip("0") for mask in self.masks
        ):
            raise ValueError("A mask must fit the window, and start and end with 1.")
        if self.lead + self.window > 62:
            raise ValueError("The window is too wide for these masks.")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for substitutions in combinations(
            range(self.window), self.window - self.matches
        ):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"No mask survives substitutions at positions {substitutions}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the set bits in each mask."""
        return [
            [pos for pos, flag in enumerate(mask) if flag == "1"] for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within its window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    Columns are ``doc_id``, ``item_id``, the zero-based start offsets ``doc_word`` and
    ``item_word``, and the overlap length in ``words``. Null and empty texts never match. Items are
    deduplicated by text, keeping the smallest id, and duplicate document rows count once.
    """
    verified = _verified(*_find_seed_candidates(docs, benchmark, rule), rule)
    bits = F.col("covered")
    start = F.min(F.col("origin") + F.bit_count(bits.bitwiseAND(-bits) - 1))
    stop = F.max(F.col("origin") + F.length(F.bin(bits)))
    spans = verified.groupBy("doc_id", "item_id", "shift").agg(
        start.alias("doc_word"),
        (start - F.col("shift")).alias("item_word"),
        (stop - start).alias("words"),
    )
    return spans.drop("shift")


def build_contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of overlapping ``items``.

    ``item_id`` and ``overlap_words`` describe the longest overlap, with ties broken by smallest
    item id. Rows with the same id get the same result, and rows with a null id are never flagged.
    """
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("items"),
        F.min_by("item_id", F.struct(-F.col("words"), "item_id")).alias("item_id"),
        F.max("words").alias("words"),
    )
    return join_summary(docs.select("doc_id"), overlap_stats, "doc_id", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.zeroifnull("items").alias("items"),
        "item_id",
        F.zeroifnull("words").alias("overlap_words"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag, leaving the rest unchanged.

    One overlap is enough to drop a document, so the first pass verifies each hit against a single
    item per seed. This catches documents that quote a template shared by many items, at one
    comparison per hit. The second pass verifies only the remaining documents against all items.
    """
    hits, items = _find_seed_candidates(docs, benchmark, rule)
    hits = materialize_as_parquet(hits.dropna(subset="id"), "seed-hits")
    one_item_per_seed = get_min_row_per_key(items, ["seed"], items.drop("seed").columns)
    first_pass_ids = materialize(
        _verified(hits, one_item_per_seed, rule).select("doc_id").distinct()
    )
    remaining_hits = hits.join(first_pass_ids.toDF("id"), "id", "anti")
    second_pass_ids = _verified(remaining_hits, items, rule).select("doc_id").distinct()
    return exclude_documents(docs, first_pass_ids.union(second_pass_ids))


def _find_seed_candidates(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the document seeds that pass the Bloom filter, and all seeds of the distinct items."""
    texts = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    # Write the seeds to Parquet so the broadcast decision uses their size, not the benchmark's.
    items = materialize_as_parquet(
        _extract_seeds(texts, "item_id", rule), "benchmark-seeds"
    )
    return _extract_seeds(docs, "doc_id", rule, _build_bloom_filter(items)), items


def _verified(hits: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the hits that satisfy the rule, with one ``covered`` bit per word from ``origin``."""
    compared = join_summary(hits.alias("doc"), items.alias("item"), "seed").select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        (F.col("doc.word") - F.col("item.word")).alias("shift"),
        (F.col("doc.word") - rule.lead).alias("origin"),
        F.least("item.words", F.lit(rule.matches)).alias("needed"),
        F.inline(F.array(F.struct(_match_bitmask(rule).alias("equal")))),
    )
    return with_pushdown_barrier(
        compared, {"covered": _window_match_bitmask(rule)}
    ).filter("covered != 0")


def _extract_seeds(
    rows: DataFrame, key: str, rule: OverlapRule, only: Broadcast | None = None
) -> DataFrame:
    """Return one row per ``seed``, with its start offset (``word``) and context (``around``).

    The context holds the surrounding word hashes. ``only`` is an optional Bloom filter on seeds.
    """
    texts = rows.select(F.col(key).cast("bigint"), text_or_empty().alias("text"))
    schema = "id bigint, words bigint, word bigint, seed bigint, around array<bigint>"
    return map_batches(texts, partial(_extract_seed_batches, rule, only), schema)


def _extract_seed_batches(
    rule: OverlapRule, only: Broadcast | None, batches: Batches
) -> Iterator[tuple]:
    context_offsets = np.arange(-rule.lead, rule.window)
    chunk_size = 2**15
    for batch in slice_batches(batches):
        words = hash_words(batch[1].to_pylist())
        row_indices = words.owners()
        lengths = words.lengths()
        padded, positions = words.padded(rule.window)
        for mask_index, offsets in enumerate(rule.offsets):
            seeds = hash_patterns(padded, offsets)[positions] + mask_index
            candidates = (
                np.arange(len(seeds))
                if only is None
                else _probe_bloom_filter(seeds, only.value)
            )
            candidates = candidates[padded[positions[candidates] + offsets[-1]] != 0]
            for start in range(0, len(candidates), chunk_size):
                chunk = candidates[start : start + chunk_size]
                yield (
                    batch[0].take(row_indices[chunk]),
                    lengths[row_indices[chunk]],
                    chunk - words.bounds[row_indices[chunk]],
                    seeds[chunk].view(np.int64),
                    matrix_to_list_array(
                        padded[positions[chunk, None] + context_offsets].view(np.int64)
                    ),
                )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build a Bloom filter of the seeds and broadcast it as a bitset of 64-bit integers."""
    num_bits = min(
        2 ** (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in PROBE_SHIFTS
    ]
    nonzero_cells = (
        seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    for shift in PROBE_SHIFTS:
        bits = (seeds >> shift).view(np.int64) & (len(bitset) * 64 - 1)
        matched = np.flatnonzero(((bitset[bits >> 6] >> (bits & 63)) & 1) != 0)
        seeds, indices = seeds[matched], indices[matched]
    return indices


def _match_bitmask(rule: OverlapRule) -> Column:
    """Return a bitmask of the positions around a hit where the document and item words match."""
    doc_context = F.col("doc.around")
    item_context = F.col("item.around")
    return sum(
        ((doc_context[pos] == item_context[pos]) & (doc_context[pos] != 0)).cast(
            "bigint"
        )
        * 2**pos
        for pos in range(rule.lead + rule.window)
    )


def _window_match_bitmask(rule: OverlapRule) -> Column:
    """Keep the ``equal`` bits that fall in a window with at least ``needed`` matches."""
    masks = [(2**rule.window - 1) << start for start in range(rule.lead + 1)]
    windows = [F.col("equal").bitwiseAND(mask) for mask in masks]
    matched = [
        F.when(F.bit_count(bits) >= F.col("needed"), bits).otherwise(0)
        for bits in windows
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), matched)
