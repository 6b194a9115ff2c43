"""Text analysis of review comments."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.star.facts import NEUTRAL_SCORE
from marketlens.storage.scratch import materialize

# Terms that appear in fewer reviews are excluded because their statistics are mostly noise.
MIN_REVIEWS = 5

LETTER_PATTERN = r"[\p{L}\p{M}]"
WORD_PATTERN = f"({LETTER_PATTERN}+)"
# A lookahead at the start of each word allows overlapping bigram matches.
BIGRAM_PATTERN = f"(?<!{LETTER_PATTERN})(?=({LETTER_PATTERN}++ {LETTER_PATTERN}+))"

# Sentinel term for the all-reviews total; it cannot collide with a real word.
ALL_REVIEWS_TERM = ""


def complaint_terms(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Compute review counts and negative-review lift for each unigram and bigram.

    Each review with a score and at least one word counts once, even if it covers several orders or
    repeats a term. Matching is case-insensitive but accent-sensitive. ``negative_lift`` is the
    term's negative rate divided by the rate across all reviews, or null if no review is negative.
    """
    score = F.col("review_score")
    message = F.col("review_comment_message")
    reviews_with_text = reviews.filter(
        score.isNotNull() & message.rlike(LETTER_PATTERN)
    )
    distinct_reviews = reviews_with_text.select("review_id", score, message).distinct()
    normalised_text = F.regexp_replace(_normalise_text(message), r"[ \t\r\n]+", " ")
    ngram_arrays = [
        F.regexp_extract_all("text", F.lit(pattern))
        for pattern in (WORD_PATTERN, BIGRAM_PATTERN)
    ]
    terms = F.array_distinct(F.concat(F.lit([ALL_REVIEWS_TERM]), *ngram_arrays))

    is_total = F.col("term") == ALL_REVIEWS_TERM
    term_counts = materialize(
        distinct_reviews.select(score, normalised_text.alias("text"))
        .withColumn("term", F.explode(terms))
        .groupBy("term")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(score < NEUTRAL_SCORE).alias("negative_reviews"),
            F.avg(score).alias("avg_review_score"),
        )
        .filter(is_total | (F.col("reviews") >= min_reviews))
    )
    negative_rate = F.col("negative_reviews") / F.col("reviews")
    baseline_rate = term_counts.filter(is_total).select(negative_rate).scalar()
    lift = F.try_divide(negative_rate, baseline_rate)
    return term_counts.filter(~is_total).withColumn("negative_lift", lift)


def _normalise_text(text: Column) -> Column:
    """Apply locale-independent lowercasing, then NFC normalisation, which Spark does not provide."""

    @F.arrow_udf("string")
    def normalise(texts: pa.Array) -> pa.Array:
        normalised = [
            unicodedata.normalize("NFC", text.lower()) for text in texts.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    return normalise(text)
