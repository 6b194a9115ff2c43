"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Two texts that share an LSH bucket and meet the similarity threshold always end up in the same
cluster, regardless of bucket size, without materializing all pairs in the bucket:

1. Deduplicate exact copies.
2. Use the smallest id in each bucket as its pivot. Buckets with the same pivot form a candidate
   group.
3. Verify each document against the pivot it shares the most buckets with. This resolves groups of
   near-identical texts with one comparison per document.
4. In groups that still contain multiple clusters, prune documents with too little weight on
   shingles found in other clusters. This resolves texts that only share a common passage.
5. Compare the remaining documents pairwise in bounded-size tiles, skipping pairs within the
   largest cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import text_or_empty, exclude_documents
from marketlens.llm.probminhash import (
    TOLERANCE,
    compute_band_keys,
    find_spanning_edges,
    compute_sketches,
    weighted_shingles,
)
from marketlens.llm.tasks import (
    Batches,
    matrix_to_list_array,
    slice_batches,
    map_batches,
    map_rows,
)
from marketlens.operators.joins import broadcast_if_small, join_summary
from marketlens.storage.scratch import materialize_as_parquet, materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH and task sizing settings for near-duplicate detection.

    With 25 bands of 5 registers, the false negative rate is 1 in 20,000 at similarity 0.8 and 1 in
    five billion at 0.9. Each block in a tile holds about ``block_bytes`` of text or ``block_rows``
    documents, whichever limit is reached first. Neither limit causes comparisons to be skipped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_registers: int = 5
    block_bytes: int = 2**21
    block_rows: int = 128


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``is_duplicate`` per row.

    Clusters are the connected components of the similarity graph. Two texts share an edge if they
    are equal or the probability Jaccard similarity of their weighted shingles meets the threshold.
    Matching is case-insensitive. Null text is treated as empty, and blank texts match only exact
    copies. Rows with a null id are excluded. Identical rows with the same id are not flagged as
    duplicates of each other.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna()
    sketches = materialize_as_parquet(_compute_sketches(texts, settings), "sketches")
    canonical_docs = materialize(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    unique_sketches = sketches.filter("has_words").join(
        canonical_docs, ["doc_id", "digest"], "semi"
    )

    members = materialize(_find_candidate_groups(unique_sketches))
    candidate_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    candidates = materialize(texts.join(candidate_ids, "doc_id", "semi").distinct())

    pivot_clusters = connected_components(
        _verify(_build_pivot_tiles(members, settings), candidates, settings)
    )
    unresolved = materialize(
        _filter_multi_class_groups(_with_class_id(members, pivot_clusters))
    )
    viable_docs = _prune_by_similarity_bound(unresolved, candidates, settings)
    remaining = materialize(join_summary(unresolved, viable_docs, "doc_id", "semi"))
    edges = _verify(
        _build_pairwise_tiles(_filter_multi_class_groups(remaining), settings),
        candidates,
        settings,
    )
    clusters = _with_class_id(
        canonical_docs, connected_components(pivot_clusters.toDF("a", "b").union(edges))
    )

    assignments = sketches.select("doc_id", "digest").join(
        clusters.drop("doc_id"), "digest"
    )
    is_duplicate = (F.col("doc_id") != F.col("class_id")).alias("is_duplicate")
    return assignments.select("doc_id", "class_id", is_duplicate)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep only rows whose ``doc_id`` is null or the smallest in its cluster."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, settings).filter("is_duplicate")
    )


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each document's ``digest``, LSH ``buckets`` and ``load`` (its cost in a tile)."""

    def sketch_batches(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            shingles, weights = weighted_shingles(
                batch["text"].to_pylist(), settings.shingle_words
            )
            registers = compute_sketches(
                shingles, weights, settings.bands * settings.band_registers
            )
            buckets = matrix_to_list_array(compute_band_keys(registers, settings.bands))
            yield batch["doc_id"], batch["digest"], batch[
                "load"
            ], shingles.lengths() > 0, buckets

    min_load = F.lit(max(settings.block_bytes // settings.block_rows, 1))
    load = F.greatest(F.octet_length("text"), min_load).cast("bigint")
    hashed_texts = texts.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "load": load}
    )
    schema = "doc_id bigint, digest binary, load bigint, has_words boolean, buckets array<bigint>"
    return map_batches(hashed_texts, sketch_batches, schema)


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and group member, with their ``shared`` bucket count."""
    entries = sketches.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    pivots = buckets.filter(F.col("n") > 1).select("bucket", "pivot")
    return (
        join_summary(entries, pivots, "bucket")
        .groupBy("pivot", "doc_id")
        .agg(F.count("*").alias("shared"), F.max("load").alias("load"))
    )


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _block_count(load: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(load / settings.block_bytes)


def _build_pivot_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles pairing each pivot with blocks of the documents it is the best match for."""
    best_pivot = F.min_by("pivot", F.struct(-F.col("shared"), "pivot"))
    assignments = (
        members.filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id")
        .agg(best_pivot.alias("pivot"), F.max("load").alias("load"))
    )
    pivots = assignments.groupBy("pivot").agg(
        _block_count(F.sum("load"), settings).alias("blocks")
    )
    assigned_block = F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    salted = join_summary(assignments, pivots, "pivot").select(
        "pivot", assigned_block, "doc_id"
    )
    return salted.union(
        pivots.select("pivot", all_blocks, F.col("pivot").alias("doc_id"))
    ).select(
        F.array("pivot", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("class_id"),
        (F.col("doc_id") == F.col("pivot")).alias("leads"),
    )


def _filter_multi_class_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple clusters, adding the loads of the largest cluster and the rest."""
    members = members.select("pivot", "doc_id", "class_id", "load")
    cluster_loads = members.groupBy("pivot", "class_id").agg(
        F.sum("load").alias("load")
    )
    pivots = cluster_loads.groupBy("pivot").agg(
        F.max_by("class_id", F.struct("load", "class_id")).alias("largest"),
        F.max("load").alias("largest_load"),
        (F.sum("load") - F.max("load")).alias("other_load"),
    )
    return join_summary(members, pivots.filter(F.col("other_load") > 0), "pivot")


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep members that could match another cluster, using shared weight as an upper bound."""

    def explode_shingles(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            shingles, weights = weighted_shingles(
                batch["text"].to_pylist(), settings.shingle_words
            )
            doc_keys = batch.select(["doc_id", "class_id"]).take(shingles.owners())
            yield *doc_keys.columns, shingles.values.view(np.int64), weights

    docs = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    schema = "doc_id bigint, class_id bigint, shingle bigint, weight double"
    shingles = map_batches(docs, explode_shingles, schema)
    spans_clusters = (F.min("class_id") < F.max("class_id")).alias("crosses")
    shared_shingles = shingles.groupBy("shingle").agg(spans_clusters).filter("crosses")
    weights = (
        join_summary(shingles, shared_shingles, "shingle", "semi")
        .groupBy("doc_id")
        .sum("weight")
    )
    return weights.filter(F.col("sum(weight)") >= settings.threshold - TOLERANCE)


def _build_pairwise_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its largest cluster."""
    in_largest = F.col("class_id") == F.col("largest")
    block = F.col("block")
    n_other_blocks = _block_count(F.col("other_load"), settings)
    n_largest_blocks = _block_count(F.col("largest_load"), settings)
    id_hash = F.xxhash64("doc_id")
    assigned_block = F.when(
        in_largest, n_other_blocks + F.pmod(id_hash, n_largest_blocks)
    ).otherwise(F.pmod(id_hash, n_other_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, n_other_blocks).otherwise(n_other_blocks + n_largest_blocks)
        - 1,
    )
    paired = members.withColumn("block", assigned_block).withColumn(
        "partner", F.explode(F.array_remove(partner_blocks, block))
    )
    tile = F.array("pivot", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(
        tile.alias("tile"), "doc_id", "class_id", in_largest.alias("leads")
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges between clusters that connect all similar texts within each tile."""

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, members in groupby(rows, key=lambda row: row[0]):
            _, class_ids, tile_texts = zip(*members, strict=True)
            shingles, weights = weighted_shingles(tile_texts, settings.shingle_words)
            yield from find_spanning_edges(
                shingles, weights, class_ids, settings.threshold
            )

    tiles_with_text = tiles.join(texts, "doc_id").repartition("tile")
    sorted_tiles = tiles_with_text.sortWithinPartitions(
        "tile", F.desc("leads"), "doc_id"
    )
    return map_rows(
        sorted_tiles.select("tile", "class_id", "text"),
        find_edges,
        "a bigint, b bigint",
    )
