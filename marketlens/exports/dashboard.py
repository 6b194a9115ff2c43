"""Export the dashboard metrics as a single nested JSON document.

Sections have one entry per state, month or label, so the document stays small at any scale.
Customer and seller lists are exported separately.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StructType

from marketlens.functions.labels import ALL_LABEL
from marketlens.functions.times import utc_literal
from marketlens.operators.rows import union_all
from marketlens.plans.marketplace import Marketplace
from marketlens.reports import categories, customers, sales, sellers
from marketlens.reports.summaries import global_row_number


@dataclass(frozen=True)
class SectionSpec:
    """Key columns and sort order for the entries of a dashboard section."""

    keys: tuple[str, ...]
    order_by: str
    descending: bool = False


SECTIONS = {
    "kpi": SectionSpec((), "total_orders"),
    "geo": SectionSpec(("state",), "customers", descending=True),
    "monthly": SectionSpec(("month",), "month"),
    "rfm": SectionSpec(("rfm_segment",), "position"),
    "campaigns": SectionSpec(("campaign_type",), "position"),
    "cohort": SectionSpec(("cohort",), "cohort"),
    "cats": SectionSpec(("category",), "position"),
    "health_summary": SectionSpec(("health_tier", "trend_status"), "health_tier"),
}


def build_dashboard_reports(market: Marketplace) -> dict[str, DataFrame]:
    """Build each section's report. Materialize the marts first, as several reports read each."""
    health_df = market.seller_health
    segments_df = market.rfm_segments
    tiers_df = health_df.groupBy("state", "health_tier").count()
    segment_counts = _collect_counts_by_state(
        market.rfm_by_state, "rfm_segment", "customers", "rfm"
    )
    tier_counts = _collect_counts_by_state(
        tiers_df, "health_tier", "count", "health_tiers"
    )
    scorecard = market.state_scorecard
    is_total = (F.col("health_tier") == ALL_LABEL) | (
        F.col("trend_status") == ALL_LABEL
    )
    return {
        "kpi": sales.kpi_overview(
            market.order_tallies, market.customers, market.purchase_history
        ),
        "geo": scorecard.join(segment_counts, "state", "left").join(
            tier_counts, "state", "left"
        ),
        "monthly": sales.monthly_revenue(market.order_tallies),
        "rfm": customers.rfm_segment_summary(segments_df),
        "campaigns": customers.campaign_summary(segments_df),
        "cohort": customers.cohort_matrix(market.cohort_retention),
        "cats": categories.top_repeat_categories(market.category_repeat_rate),
        "health_summary": sellers.health_tier_trend(health_df).filter(~is_total),
    }


def assemble(reports: Mapping[str, DataFrame], generated_at: datetime) -> DataFrame:
    """Return one row with the ``generated`` timestamp and a sorted array of entries per section."""
    sections_df = union_all(_collect_as_array(reports[name], name) for name in SECTIONS)
    array_cols = [F.first(name, ignorenulls=True).alias(name) for name in SECTIONS]
    return sections_df.agg(utc_literal(generated_at).alias("generated"), *array_cols)


def write_document(document_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON document at ``path`` and read it back."""
    document_df.write.mode("overwrite").json(
        path, encoding="UTF-8", ignoreNullFields=False
    )
    return document_df.sparkSession.read.schema(document_df.schema).json(
        path, mode="FAILFAST"
    )


def flatten_metrics(document_df: DataFrame) -> DataFrame:
    """Flatten numeric values into rows of ``section``, ``entry``, ``field`` and ``value``."""
    section_dfs = []
    for name, section in SECTIONS.items():
        entries_df = document_df.select(F.inline(name))
        entry_key = F.concat_ws("|", *section.keys) if section.keys else F.lit("all")
        metrics = F.explode(_numeric_fields_map(entries_df.schema)).alias(
            "field", "value"
        )
        section_dfs.append(
            entries_df.select(
                F.lit(name).alias("section"), entry_key.alias("entry"), metrics
            )
        )
    return union_all(section_dfs)


def _collect_counts_by_state(
    counts_df: DataFrame, label_col: str, count_col: str, name: str
) -> DataFrame:
    map_entries = F.sort_array(F.collect_list(F.struct(label_col, count_col)))
    return counts_df.groupBy("state").agg(F.map_from_entries(map_entries).alias(name))


def _collect_as_array(report_df: DataFrame, name: str) -> DataFrame:
    section = SECTIONS[name]
    sort_key = F.desc(section.order_by) if section.descending else section.order_by
    numbered_df = report_df.select(
        F.struct("*").alias("entry"), global_row_number(sort_key, *section.keys)
    )
    sorted_entries = F.array_sort(
        F.collect_list(F.struct("position", "entry")),
        lambda left, right: left["position"] - right["position"],
    )
    return numbered_df.agg(sorted_entries["entry"].alias(name))


def _numeric_fields_map(schema: StructType) -> Column:
    """Combine an entry's numeric columns, nested counts and cohort rates into one map."""

    def prefix_keys(name: str) -> Column:
        counts = F.coalesce(F.col(name), F.create_map().cast(schema[name].dataType))
        return F.transform_keys(counts, lambda key, _: F.concat(F.lit(f"{name}."), key))

    maps = []
    for field in schema:
        if isinstance(field.dataType, NumericType):
            maps.append(F.create_map(F.lit(field.name), F.col(field.name)))
        elif isinstance(field.dataType, MapType):
            maps.append(prefix_keys(field.name))
        elif field.name == "rates":
            maps.append(F.map_from_arrays("offsets", "rates"))
    return F.map_concat(*[metric_map.cast("map<string,double>") for metric_map in maps])
