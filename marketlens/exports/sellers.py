"""Filtered CSV exports of the seller priority list."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.functions.text import fill_missing_text, title_case
from marketlens.sources.csv_files import read_csv, write_csv
from marketlens.sources.schemas import STRING, LONG, columns

CSV_SCHEMA = columns(
    seller_id=STRING,
    zip_code=STRING,
    state=STRING,
    city=STRING,
    total_orders=LONG,
    avg_review=DoubleType(),
    on_time_pct=DoubleType(),
    health_score=DoubleType(),
    health_tier=STRING,
    recent_score=DoubleType(),
    score_delta=DoubleType(),
    trend_status=STRING,
    reason=STRING,
)
DISPLAY_ID_LENGTH = 12


@dataclass(frozen=True)
class SellerFilter:
    """The dashboard's seller filters.

    Only sellers with an intervention reason are selected, unless ``mode`` is ``all`` and ``state``
    is set. All filters that are set are combined with AND; the score range is inclusive.
    """

    mode: Literal["intervention", "all"] = "intervention"
    state: str | None = None
    tier: str | None = None
    trend: str | None = None
    score_range: tuple[float, float] | None = None


STANDARD_EXPORTS = {
    "intervention": SellerFilter(),
    "state": SellerFilter(mode="all", state="SP"),
    "declining": SellerFilter(trend="declining", tier="at_risk", score_range=(45, 60)),
}


def filter_sellers(priority_df: DataFrame, seller_filter: SellerFilter) -> DataFrame:
    """Return the rows of the priority list that match ``seller_filter``."""
    sellers_df = priority_df
    if not (seller_filter.mode == "all" and seller_filter.state):
        sellers_df = sellers_df.filter(F.col("intervention_reason").isNotNull())
    equality_filters = {
        "state": seller_filter.state,
        "health_tier": seller_filter.tier,
        "trend_status": seller_filter.trend,
    }
    for column, value in equality_filters.items():
        if value:
            sellers_df = sellers_df.filter(F.col(column) == value)
    if seller_filter.score_range:
        sellers_df = sellers_df.filter(
            F.col("health_score").between(*seller_filter.score_range)
        )
    return sellers_df


def write_seller_export(sellers_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that list sellers by priority when read in name order."""
    export_df = sellers_df.orderBy("position").select(
        F.concat(F.substring("seller_id", 1, DISPLAY_ID_LENGTH), F.lit("…")).alias(
            "seller_id"
        ),
        fill_missing_text(F.col("zip_code")).alias("zip_code"),
        "state",
        title_case(fill_missing_text(F.col("city"))).alias("city"),
        "total_orders",
        F.col("avg_review_score").alias("avg_review"),
        F.col("on_time_rate_pct").alias("on_time_pct"),
        "health_score",
        "health_tier",
        F.col("recent_health_score").alias("recent_score"),
        "score_delta",
        "trend_status",
        F.col("intervention_reason").alias("reason"),
    )
    write_csv(export_df, path)


def read_seller_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a seller CSV export."""
    return read_csv(spark, path, CSV_SCHEMA)
