"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document. For the
remaining 0.4, each document gets an inclusion probability and is ranked by the odds of a uniform
draw divided by the odds of that probability. The top-ranked documents form a fixed-size sample,
measured in words like the target, so each source is within half a document of its target.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.corpus import deterministic_uniform
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.ranking import with_row_number, with_exclusive_cumsum
from marketlens.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FRAGMENT_WORDS = 100
ADDED_COLUMNS = ("size", "source_size", "target", "taken", "copies", "inclusion")


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def prefer_substantial(size: Column) -> Column:
    """Return a preference score that favours full documents over short fragments."""
    return size / (size + FRAGMENT_WORDS)


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``share`` times the corpus size, with each source capped at ``max_epochs``.

    ``preference`` maps a document's size to a score from 0 to 1. It biases inclusion probabilities
    within a source without changing the expected sample size.
    """

    share: float = 1.0
    max_epochs: float = 3.0
    preference: Callable[[Column], Column] = prefer_substantial
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its sampling statistics.

    ``size`` defaults to the word count of ``text``, and ``taken`` is size times copies.
    ``source_size`` and ``target`` refer to the row's ``source``. ``inclusion`` is the probability
    of one extra copy beyond the guaranteed ones. A capped source's shortfall is redistributed to
    the other sources by weight.

    Null is treated as a regular source. A source with no positive weight or no words contributes
    nothing, and duplicate weight entries for a source are summed. Sampling is deterministic in the
    seed, ``doc_id`` and size, so reruns are reproducible and duplicate rows get the same number of
    copies.
    """
    row = F.col("row")
    for name in ADDED_COLUMNS:
        row = row.withField(name, F.col(name))
    return (
        _apply_sampling_rates(docs, weights, settings, size)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Replicate each row, unchanged, by the number of copies that ``with_copies`` assigns to it."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return (
        _apply_sampling_rates(docs, weights, settings, size)
        .select("row", repeats)
        .select("row.*")
    )


def _apply_sampling_rates(
    docs: DataFrame, weights: DataFrame, settings: MixSettings, size: Column | None
) -> DataFrame:
    """Compute per-source rates and rank cutoffs from sizes alone, then apply them to the rows."""
    size = word_count() if size is None else F.greatest(size, F.lit(0)).cast("bigint")
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", size.alias("size")
    )
    sizes = materialize(rows.drop("row"))
    rates = materialize(_compute_sampling_rates(sizes, weights, settings))
    cutoffs = _compute_rank_cutoffs(_with_sampling_rank(sizes, rates, settings))
    ranked = _with_sampling_rank(
        rows, materialize(rates.join(cutoffs, "source_id", "left")), settings
    )

    is_sampled = F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False))
    counted = ranked.withColumn(
        "copies", (F.col("whole") + is_sampled.cast("int")).cast("int")
    )
    return counted.withColumn("taken", F.col("copies") * F.col("size"))


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target and split its rate into ``whole`` and ``fraction`` parts."""
    size = F.col("size")
    source_size = F.col("source_size")
    # Sum as decimals because, unlike doubles, their total does not depend on row order.
    preference_sum = F.sum(
        (settings.preference(size) * size).cast("decimal(24,6)")
    ).cast("double")
    totals = sizes.groupBy(F.col("source").alias("name")).agg(
        F.sum(size).alias("source_size"),
        F.zeroifnull(F.try_divide(preference_sum, F.sum(size))).alias(
            "mean_preference"
        ),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(
            source_weights, F.col("name").eqNullSafe(F.col("source")), "left"
        ).select(
            *totals.columns,
            F.greatest("weight", F.lit(0.0)).alias("weight"),
            (source_size * float(settings.max_epochs)).alias("ceiling"),
            F.monotonically_increasing_id().alias("source_id"),
        )
    )
    target = F.least(
        "ceiling", F.col("weight") * _solve_words_per_weight(sources, settings)
    )
    rate = F.zeroifnull(F.try_divide(target, source_size))
    return sources.withColumns(
        {"target": target, "whole": F.floor(rate), "fraction": rate % 1}
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for words per unit weight, iteratively reallocating the budget to uncapped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * words_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        updated = (
            total_size * settings.share - capped_size * settings.max_epochs
        ) / uncapped_weight
        if updated <= words_per_weight:
            return words_per_weight
        words_per_weight = updated


def _with_sampling_rank(
    df: DataFrame, rates: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the source's rates, ``inclusion`` probability and ``rank`` (null if inclusion is 0)."""
    fraction = F.col("fraction")
    inclusion = F.col("inclusion")
    # The bias has a size-weighted mean of 0 per source, and is scaled to keep inclusion in [0, 1].
    bias = (1 - fraction) * (
        settings.preference(F.col("size")) - F.col("mean_preference")
    )
    uniform = deterministic_uniform(F.lit(settings.seed), "doc_id", "size")
    return (
        df.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("inclusion", fraction * (1 + bias))
        .withColumn(
            "rank", F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
        )
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank cutoff that brings each source's sample closest to its remaining target."""
    remaining = (F.col("target") - F.col("whole") * F.col("source_size")).alias(
        "missing"
    )
    candidates = ranked.select("source_id", "rank", "size", remaining).filter(
        F.col("rank").isNotNull()
    )
    cumulative = with_exclusive_cumsum(
        candidates, "size", ["rank", "size"], within=["source_id"]
    )
    sampled = cumulative.filter(
        F.col("total_before") + F.col("size") / 2 < F.col("missing")
    )
    return sampled.groupBy("source_id").agg(F.max("rank").alias("cutoff"))
