"""I-Match fingerprints: hashes of a text's distinct terms that are neither common nor rare.

A single hash changes whenever any term does, so a fingerprint holds one signature for each of
several random subsets of the lexicon (Kołcz, Chowdhury and Alspector, 2004). Each subset samples a
smaller fraction than the previous one. Large subsets distinguish near-duplicates and small ones
tolerate heavy edits, so the number of matching signatures measures similarity at any text length.

The lexicon is uninformative for texts whose terms are mostly out of vocabulary. These texts also
get secondary signatures, computed by applying the same subset sampling to all of their terms.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.llm.tasks import Batches, map_batches
from marketlens.llm.words import (
    HASH_BASE,
    Ragged,
    hash_segments,
    hash_words,
    splitmix64,
)
from marketlens.operators.joins import broadcast_if_small, join_summary
from marketlens.session import apply_defaults
from marketlens.storage.scratch import materialize

# Keep terms that occur in at most 14% of distinct texts, and in at least one in 22,000.
IDF_BAND = (2.0, 10.0)

# Texts with under 25% of their terms in the lexicon require secondary signatures. Replacing a third
# of the terms can raise that coverage to 50%, so texts below 50% also store them as a fallback.
NEEDED_SHARE, NEEDED_MARK = 0.25, "!"
SPARE_SHARE, SPARE_MARK = 0.5, "/"

# Subset i samples a fraction exp(-i / SUBSETS_PER_STEP) of the lexicon. Texts that share half of
# their terms have no matching signature with a probability of about 2 ** -SUBSETS_PER_STEP.
NUM_SUBSETS = 128
SUBSETS_PER_STEP = 12

# A lexicon with this many terms uses 48 MB.
BROADCAST_TERM_LIMIT = 2_000_000


def fit_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of each word in ``text`` with an IDF in ``idf_band``.

    Words are case-insensitive runs of letters and digits. IDF is ln(distinct texts / distinct texts
    containing the word), so exact duplicates count once. Near-duplicates inflate the document
    frequency of their words, so for common words, all texts made up mostly of common words count as
    one. Null is treated as empty text. An empty or very small table produces an empty lexicon.
    """
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "digest", _sha256_digest("text")
    )
    duplicates = materialize(texts.groupBy("digest").count().where(F.col("count") > 1))
    num_duplicates = duplicates.agg(F.sum(F.col("count") - 1)).first()[0] or 0

    # Weight duplicates by 1 / count, because deduplicating them would shuffle every text.
    weight = (1 / F.coalesce("count", F.lit(1))).alias("weight")
    weighted = join_summary(texts, broadcast_if_small(duplicates), "digest", "left")
    weighted = weighted.select("text", weight)
    idf = F.log(F.lit(docs.count() - num_duplicates) / F.col("texts"))
    doc_freqs = materialize(
        _count_document_frequencies(weighted).where(idf <= idf_band[1])
    )

    common_terms = doc_freqs.where(idf < idf_band[0])
    near_dup_freqs = _count_document_frequencies(
        weighted,
        docs.sparkSession.sparkContext.broadcast(_collect_term_index(common_terms)),
    )
    joined = common_terms.join(
        near_dup_freqs.withColumnRenamed("texts", "crowd"), "term"
    )
    doc_freqs = doc_freqs.union(
        joined.select("term", F.col("texts") - F.col("crowd") + 1)
    )
    return materialize(
        doc_freqs.where(idf.between(*idf_band)).select("term", idf.alias("idf"))
    )


def with_fingerprints(
    df: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    broadcast_limit: int = BROADCAST_TERM_LIMIT,
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``, or one per output-to-input entry in ``columns``.

    A fingerprint lists the hex signature of every subset that contains a term of the text. If most
    terms are outside the lexicon, a marker and the secondary signatures are appended. A text with
    no words falls back to its MD5 hash and matches only exact duplicates. Null is treated as empty
    text. A lexicon above ``broadcast_limit`` terms is joined instead of broadcast, with identical
    results.
    """
    spark, columns = apply_defaults(df.sparkSession), columns or {"fingerprint": "text"}
    texts = {
        name: text_or_empty(F.col("row")[column]) for name, column in columns.items()
    }
    fingerprinted = df.select(F.struct("*").alias("row"))
    if lexicon.count() <= broadcast_limit:
        index = _collect_term_index(lexicon)
        lexicon_bc = spark.sparkContext.broadcast(
            (index, _subset_memberships(index.to_numpy()))
        )
        for name, text in texts.items():
            fingerprinted = fingerprinted.withColumn(
                name, _fingerprint_via_broadcast(lexicon_bc, text)
            )
    else:
        for name, text in texts.items():
            fingerprinted = _fingerprint_via_join(fingerprinted, lexicon, name, text)

    row = F.col("row")
    for name, text in texts.items():
        row = row.withField(name, F.coalesce(name, F.md5(text)))
    return fingerprinted.select(F.inline(F.array(row)))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Texts with similarity J share about ``-SUBSETS_PER_STEP * ln(1 - J)`` signatures, and this
    inverts that formula. Identical signatures give 1 and disjoint ones give 0. If either text
    requires secondary signatures and both have them, those are compared instead, and the estimate
    covers all terms.
    """
    parts = [
        F.split(fingerprint, f"[{NEEDED_MARK}{SPARE_MARK}]")
        for fingerprint in (left, right)
    ]
    last_common_index = F.least(*map(F.size, parts)) - 1
    part_index = F.when(
        F.concat(left, right).contains(NEEDED_MARK), last_common_index
    ).otherwise(0)
    left, right = (F.get(fingerprint_parts, part_index) for fingerprint_parts in parts)
    num_matches = F.size(F.array_intersect(F.split(left, " "), F.split(right, " ")))
    estimate = 1 - F.pow(1 - 1 / SUBSETS_PER_STEP, num_matches)
    return F.when(F.equal_null(left, right), 1.0).otherwise(estimate)


def _sha256_digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hash_distinct_terms(texts: pa.Array) -> Ragged:
    return hash_words(texts.to_pylist()).distinct()[0]


def _collect_term_index(terms: DataFrame) -> pd.Index:
    return pd.Index(terms.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _count_document_frequencies(
    weighted: DataFrame, common_terms: Broadcast | None = None
) -> DataFrame:
    """Return the weighted number of ``texts`` containing each ``term``.

    If ``common_terms`` is given, count only texts that consist mostly of those terms.
    """

    def count_terms(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            terms = _hash_distinct_terms(batch[0])
            if common_terms is not None:
                uncommon = terms.take(
                    np.flatnonzero(common_terms.value.get_indexer(terms.values) < 0)
                )
                is_mostly_common = uncommon.lengths() < NEEDED_SHARE * terms.lengths()
                terms = terms.take(np.flatnonzero(is_mostly_common[terms.owners()]))
            codes, uniques = pd.factorize(terms.values.view(np.int64))
            yield uniques, np.bincount(
                codes, batch[1].to_numpy()[terms.owners()]
            ).astype(float)

    partial_counts = map_batches(weighted, count_terms, "term bigint, texts double")
    return partial_counts.groupBy("term").agg(F.rint(F.sum("texts")).alias("texts"))


def _subset_memberships(terms: np.ndarray) -> np.ndarray:
    """Return a packed membership bitmap with one column of bytes per term and one bit per subset."""
    bitmap = np.zeros((NUM_SUBSETS // 8, len(terms)), np.uint8)
    hashes = terms
    for subset in range(NUM_SUBSETS):
        hashes = splitmix64(hashes + HASH_BASE)
        is_member = (hashes >> 32) < round(2**32 * math.exp(-subset / SUBSETS_PER_STEP))
        bitmap[subset // 8] |= is_member.view(np.uint8) << (subset % 8)
    return bitmap


def _compute_signatures(terms: Ragged, memberships: np.ndarray) -> list[str]:
    """Return the hex-encoded signatures of each text's sorted, distinct terms."""
    signatures = np.zeros((len(terms.bounds) - 1, NUM_SUBSETS), ">u4")
    for subset in range(NUM_SUBSETS):
        byte_index, bit = divmod(subset, 8)
        subset_terms = terms.take(
            np.flatnonzero((memberships[byte_index] & (1 << bit)) != 0)
        )
        nonempty = np.flatnonzero(subset_terms.lengths())
        hashes = splitmix64(
            hash_segments(subset_terms.values, subset_terms.bounds[nonempty]) + subset
        )
        signatures[nonempty, subset] = np.maximum(hashes >> 32, 1)
    return [row[row != 0].tobytes().hex(" ", 4) for row in signatures]


def _compute_fingerprints(
    terms: Ragged, lexicon_terms: Ragged, memberships: np.ndarray
) -> pa.Array:
    """Return each text's fingerprint, or null if it has no terms.

    ``memberships`` is the subset membership bitmap of ``lexicon_terms``.
    """
    fingerprints = _compute_signatures(lexicon_terms, memberships)
    sizes = terms.lengths()
    needs_secondary, has_secondary = (
        lexicon_terms.lengths() < share * sizes for share in (NEEDED_SHARE, SPARE_SHARE)
    )
    secondary_terms = Ragged(
        terms.values[has_secondary.repeat(sizes)], np.cumsum([0, *sizes[has_secondary]])
    )
    secondary = _compute_signatures(
        secondary_terms, _subset_memberships(secondary_terms.values)
    )
    for i, signatures in zip(np.flatnonzero(has_secondary), secondary, strict=True):
        fingerprints[i] += (
            NEEDED_MARK if needs_secondary[i] else SPARE_MARK
        ) + signatures
    return pa.array([fingerprint or None for fingerprint in fingerprints], pa.string())


def _fingerprint_via_broadcast(lexicon: Broadcast, text: Column) -> Column:
    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        index, memberships = lexicon.value
        terms = _hash_distinct_terms(texts)
        term_ids = index.get_indexer(terms.values)
        in_lexicon = np.flatnonzero(term_ids >= 0)
        return _compute_fingerprints(
            terms,
            terms.take(in_lexicon),
            memberships.take(term_ids[in_lexicon], axis=1),
        )

    return fingerprint_udf(text)


def _fingerprint_via_join(
    df: DataFrame, lexicon: DataFrame, name: str, text: Column
) -> DataFrame:
    def explode_terms(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            terms = _hash_distinct_terms(batch[1])
            yield batch[0].take(terms.owners()), terms.values.view(np.int64)

    def to_sorted_ragged(lists: pa.Array) -> Ragged:
        bounds = lists.offsets.to_numpy()
        return Ragged(
            lists.flatten().to_numpy().view(np.uint64), bounds - bounds[0]
        ).distinct()[0]

    @F.arrow_udf("string")
    def fingerprint_udf(all_terms: pa.Array, known_terms: pa.Array) -> pa.Array:
        lexicon_terms = to_sorted_ragged(known_terms)
        return _compute_fingerprints(
            to_sorted_ragged(all_terms),
            lexicon_terms,
            _subset_memberships(lexicon_terms.values),
        )

    keyed = df.withColumn("_digest", _sha256_digest(text))
    texts = keyed.select("_digest", text.alias("text"))
    postings = map_batches(texts, explode_terms, "_digest binary, term bigint")
    joined = join_summary(
        postings, lexicon.selectExpr("term", "term AS known"), "term", "left"
    )
    terms = joined.groupBy("_digest").agg(
        F.collect_set("term").alias("terms"), F.collect_set("known").alias("known")
    )
    fingerprints = terms.select(
        "_digest", fingerprint_udf("terms", "known").alias(name)
    )
    return join_summary(keyed, fingerprints, "_digest", "left")
