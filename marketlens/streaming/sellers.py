"""Streaming seller tables maintained from the extract and review streams."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from marketlens.functions.text import surrogate_key
from marketlens.operators.joins import broadcast_if_small
from marketlens.sources.schemas import STRING, LONG, columns
from marketlens.staging.models import cast_review_columns
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.facts import NEUTRAL_SCORE, is_valid_review
from marketlens.star.seller_history import SellerHistory
from marketlens.storage.files import Location
from marketlens.storage.lookup import LookupTable
from marketlens.storage.scratch import materialize
from marketlens.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    maintain_running_totals,
)

PERIOD, PERIOD_STEP = "90 days", "30 days"
PERIOD_KEYS = ("seller_id", "period_start")
PERIOD_SCHEMA = columns(
    seller_id=STRING,
    period_start=DateType(),
    reviews=LONG,
    negative_reviews=LONG,
    score_sum=LONG,
)


def seller_snapshot(raw_extracts: DataFrame, folder: str) -> LiveTable:
    """Maintain the SCD Type 2 seller history by merging each incoming full extract.

    Extracts must arrive in chronological order, each within a single micro-batch, because a seller
    missing from an extract is treated as deleted. Move each extract's folder into the input
    directory atomically, and don't limit the files per batch. Redelivered extracts are skipped.
    """
    history = SellerHistory(raw_extracts.sparkSession, f"{folder}/table")

    def merge_batch(extracts: DataFrame, _batch_id: int) -> None:
        history.merge_extracts(extracts)

    return LiveTable(folder, raw_extracts, merge_batch, history.read)


def seller_review_trend(
    raw_reviews: DataFrame, fact: DataFrame, sources: Sequence[Location], folder: str
) -> LiveTable:
    """Aggregate each seller's valid reviews over 90-day windows that slide by 30 days.

    A review is attributed once to each seller of its order in the static ``fact`` table, which is
    derived from the files at ``sources``. Duplicates are dropped however late they arrive, so the
    streaming state retains a digest of every review seen. Each micro-batch reads only the order
    buckets and period partitions that it affects.
    """
    order_sellers = (
        fact.dropna(subset=["order_id", "seller_id", PURCHASED_AT])
        .groupBy("order_id", "seller_id")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
    )
    seller_lookup = LookupTable(
        order_sellers, "order_id", sources, f"{folder}/sellers_of_orders"
    )

    score = F.col("review_score")
    created_at = F.col("review_creation_date")
    reviews = cast_review_columns(raw_reviews).filter(
        score.isNotNull() & created_at.isNotNull()
    )
    digest = surrogate_key(*reviews.columns).alias("digest")
    projected_reviews = reviews.select(
        digest, "order_id", F.to_date(created_at).alias("day"), score
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        aggregations = {
            "reviews": F.count("*"),
            "negative_reviews": F.count_if(score < NEUTRAL_SCORE),
            "score_sum": F.sum(score),
        }
        daily_totals = batch.groupBy("order_id", "day").agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        daily_totals = broadcast_if_small(materialize(daily_totals))
        period = F.window(F.col("day").cast("timestamp_ntz"), PERIOD, PERIOD_STEP)
        return (
            seller_lookup.around(daily_totals)
            .join(daily_totals, "order_id")
            .filter(is_valid_review("day"))
            .withColumn("period", period)
            .groupBy("seller_id", F.to_date("period.start").alias("period_start"))
            .agg(*[F.sum(name).alias(name) for name in aggregations])
        )

    deduplicated_reviews = deduplicate_stream(projected_reviews)
    totals = maintain_running_totals(
        deduplicated_reviews,
        aggregate_batch,
        PERIOD_SCHEMA,
        PERIOD_KEYS,
        folder,
        partition_by="period_start",
    )

    def read_with_avg_score() -> DataFrame:
        avg_score = F.col("score_sum") / F.col("reviews")
        return totals.read().withColumn("avg_review_score", avg_score).drop("score_sum")

    return replace(totals, read=read_with_avg_score)
