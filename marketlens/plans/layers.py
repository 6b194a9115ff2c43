"""Steps that build, validate and publish each layer. The daily refresh chains these steps."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.concurrency import run_concurrently
from marketlens.exports import alert, customers, dashboard
from marketlens.functions.ids import unpack_ids
from marketlens.plans.marketplace import (
    DIMENSIONS,
    FACTS,
    MART_TABLES,
    STAGING_VIEWS,
    STAR_TABLES,
    Marketplace,
)
from marketlens.plans.output import OutputStore
from marketlens.quality.anomaly_report import anomaly_report
from marketlens.quality.quarantine import split_by_rules
from marketlens.quality.rules import Suites, Tables, evaluate_suites, summarise_results
from marketlens.quality.suites import (
    MART_SUITES,
    STAGING_SUITES,
    STAR_SUITES,
    RowBounds,
    prepare_for_validation,
    build_raw_suites,
)
from marketlens.sources.raw import RawTables, load_extracts, utc_now
from marketlens.staging.models import stg_sellers
from marketlens.star.dimensions import get_current_versions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """A layer's stored rule results, with counts of passed and failed rules."""

    results: DataFrame
    passed: int
    failed: int

    @property
    def success(self) -> bool:
        return self.failed == 0


def write_raw_load(
    output: OutputStore,
    tables: Mapping[str, DataFrame],
    extracted_at: datetime | None = None,
) -> None:
    """Overwrite the raw tables with one extract and record the load. ``extracted_at`` defaults to now."""
    extract_timestamp = extracted_at or utc_now()
    load_extracts(output.raw, tables, tables.get, extract_timestamp)
    output.record_load(tables, extract_timestamp)


def quarantine_invalid_rows(
    output: OutputStore, name: str, raw_df: DataFrame
) -> DataFrame:
    """Quarantine the rows of a raw table that fail a quality gate rule, and return the valid rows."""
    valid_df, invalid_df = split_by_rules(name, raw_df)
    output.quarantine.replace(name, invalid_df)
    return valid_df


def check_raw(
    market: Marketplace, output: OutputStore, row_bounds: RowBounds | None = None
) -> ValidationResult:
    """Run the raw quality gate, and write its results and a per-table summary."""
    suites = build_raw_suites(row_bounds)
    tables = {
        name: prepare_for_validation(name, market.packed.raw[name]) for name in suites
    }
    validation = _run_checks(output, "raw_quality_gate", tables, suites)
    output.quality.replace("raw_quality_summary", summarise_results(validation.results))
    return validation


def report_anomalies(market: Marketplace, output: OutputStore) -> DataFrame:
    """Count all advisory anomalies and write the report."""
    return output.quality.replace(
        "raw_anomaly_report", anomaly_report(market.packed.raw)
    )


def validate_raw(
    market: Marketplace, output: OutputStore, row_bounds: RowBounds | None = None
) -> ValidationResult:
    """Run the raw quality gate and the anomaly report concurrently. Only the gate affects the result."""
    validation, _ = run_concurrently(
        market.spark,
        lambda: check_raw(market, output, row_bounds),
        lambda: report_anomalies(market, output),
    )
    return validation


def publish_staging(market: Marketplace, output: OutputStore) -> ValidationResult:
    """Register the staging models as temporary views of the same names, and validate them."""
    market.create_views(*STAGING_VIEWS)
    views = market.packed.models(*STAGING_VIEWS)
    return _run_checks(output, "staging_assertions", views, STAGING_SUITES)


def update_seller_history(market: Marketplace, output: OutputStore) -> DataFrame:
    """Merge new archived extracts into the seller history, then the current sellers dated a day later."""
    output.seller_history.merge_extracts(market.raw["raw_seller_extracts"])
    output.seller_history.merge_current(market.stg_sellers)
    return output.seller_history.read()


def snapshot_last_load(output: OutputStore) -> None:
    """Merge the latest load's sellers into the seller history, as of that load's extraction time."""
    load = output.last_load()
    sellers = stg_sellers(RawTables(load.raw)["raw_sellers"])
    output.seller_history.merge_current(sellers, load.extracted_at)


def write_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    """Build one dimension, fact or mart from the raw tables, and overwrite its stored table."""
    model = getattr(Marketplace.open(spark, data_dir), name)
    return OutputStore(spark, output_dir).marts.replace(name, model)


def write_star_schema(market: Marketplace, output: OutputStore) -> None:
    """Overwrite the dimensions and facts. Both seller dimensions are built from the stored history."""

    def write_dimensions() -> None:
        market.use(seller_snapshot=output.seller_history.read())
        market.store("seller_snapshot", "zip_centroids", warehouse=output.work)
        market.use(current_sellers=get_current_versions(market.seller_snapshot))
        market.store(*DIMENSIONS, warehouse=output.marts)

    run_concurrently(
        market.spark,
        write_dimensions,
        lambda: market.store(*FACTS, warehouse=output.marts),
    )


def load_or_write_star_schema(market: Marketplace, output: OutputStore) -> None:
    """Reuse the stored star schema if it was built from the latest load, otherwise rebuild it."""
    work_tables = ("seller_snapshot", "zip_centroids")
    if output.has_build(STAR_TABLES, work_tables):
        market.use(
            **output.work.read_all(*work_tables), **output.marts.read_all(*STAR_TABLES)
        )
    else:
        write_star_schema(market, output)
        output.record_build(STAR_TABLES, work_tables)


def write_marts(
    market: Marketplace, output: OutputStore, names: Sequence[str] = MART_TABLES
) -> None:
    """Replace the analytical marts, all built from the same orders and for one analysis date."""
    seller_marts = [name for name in names if name == "seller_health"]
    remaining_marts = [
        name for name in names if name not in (*seller_marts, "customer_summary")
    ]

    def write_customer_marts() -> None:
        if market.ready("delivered_orders") is None:
            market.store("delivered_orders", warehouse=output.work)
        if "customer_summary" in names:
            market.store("customer_summary", warehouse=output.marts)
            market.use(purchase_history=market.customer_summary)
        market.store(*remaining_marts, warehouse=output.marts)

    def write_seller_marts() -> None:
        log.info("Building the marts as of %s", market.as_of)
        market.store(*seller_marts, warehouse=output.marts)

    run_concurrently(market.spark, write_customer_marts, write_seller_marts)


def check_star_schema(market: Marketplace, output: OutputStore) -> ValidationResult:
    """Evaluate the assertions on the dimensions and facts, and write the results."""
    return _run_checks(
        output, "star_assertions", market.packed.models(*STAR_TABLES), STAR_SUITES
    )


def check_marts(market: Marketplace, output: OutputStore) -> ValidationResult:
    """Evaluate the assertions on the analytical marts, and write the results."""
    return _run_checks(
        output, "mart_assertions", market.packed.models(*MART_TABLES), MART_SUITES
    )


def publish_dashboard(market: Marketplace, output: OutputStore) -> DataFrame:
    """Write the dashboard document and read it back as a DataFrame."""
    market.store("order_tallies", warehouse=output.work)
    document = dashboard.assemble(
        dashboard.build_dashboard_reports(market.packed), utc_now()
    )
    return dashboard.write_document(document, output.published("dashboard"))


def publish_winback_list(market: Marketplace, output: OutputStore) -> DataFrame:
    """Write the customer JSON export and read it back as a DataFrame."""
    export_dir = output.published("customers")
    winback_df = customers.winback_list(
        market.packed.rfm_segments, market.packed.addresses
    )
    customers.write_json(unpack_ids(winback_df), export_dir)
    return customers.read_json(market.spark, export_dir)


def publish_alert(market: Marketplace, output: OutputStore) -> DataFrame:
    """Write the table of flagged sellers and the alert text generated from it, and return the table."""
    alerts = output.marts.replace(
        "seller_alerts", alert.seller_alerts(market.seller_health)
    )
    alert.write_alert(alerts, output.published("alert"))
    return alerts


def _run_checks(
    output: OutputStore, name: str, tables: Tables, suites: Suites
) -> ValidationResult:
    results = output.quality.replace(name, evaluate_suites(tables, suites))
    passed, failed = results.agg(
        F.count_if("success"), F.count_if(~F.col("success"))
    ).first()
    log.info("%s: %d rules passed, %d failed", name, passed, failed)
    return ValidationResult(results, passed, failed)
