"""Marketplace analytics on Spark: load raw tables, refresh the marts, run reports and streams."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from marketlens.catalogue import QUERIES
from marketlens.plans import layers
from marketlens.plans.increments import IncrementalRefresh, get_label_changes
from marketlens.plans.marketplace import (
    MART_TABLES,
    STAGING_VIEWS,
    STAR_TABLES,
    Marketplace,
    load_marketplace,
)
from marketlens.plans.options import ModelOptions, RefreshOptions
from marketlens.plans.output import OutputStore
from marketlens.plans.refresh import DailyRefresh, succeeded
from marketlens.quality.suites import RAW_VALUE_RULES
from marketlens.session import build_session
from marketlens.sources.csv_files import ingest_csv
from marketlens.sources.database import SourceDatabase, extract_schema
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.storage.warehouse import Warehouse
from marketlens.streaming.jobs import JOBS, Feeds

OK, CHECKS_FAILED = 0, 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    return arguments.command(arguments)


def _cmd_refresh(arguments: Namespace) -> int:
    """Run the daily job, or resume one that was interrupted."""
    options = RefreshOptions(
        models=ModelOptions(
            arguments.as_of, arguments.cutoff, tuple(arguments.exclude_orders)
        ),
        extracted_at=arguments.extracted_at,
        enforce_checks=not arguments.record_only,
        row_bounds=dict(arguments.row_bounds),
        quarantine=arguments.quarantine,
    )
    results = DailyRefresh(
        build_session(), arguments.tables, arguments.output, options
    ).run()
    for stage, result in results.items():
        has_checks = result.passed_checks or result.failed_checks
        check_summary = (
            f"{result.passed_checks} checks passed, {result.failed_checks} failed"
        )
        print(
            f"{stage:15} {result.status:10} {check_summary if has_checks else ''}".rstrip()
        )
    return OK if succeeded(results) else CHECKS_FAILED


def _cmd_increment(arguments: Namespace) -> int:
    """Apply order changes to the stored facts and marts, and show the resulting label changes."""
    spark = build_session()
    refresh = IncrementalRefresh(spark, arguments.output)
    if arguments.start_from:
        refresh.start(arguments.start_from)
    previous_tables = refresh.tables()
    refresh.apply(read_raw(spark, arguments.feed, "raw_order_feed"))
    get_label_changes(previous_tables, refresh.tables()).show(
        arguments.rows, truncate=False
    )
    return OK


def _cmd_superseded(arguments: Namespace) -> int:
    """List the directories of superseded table versions, which can be deleted."""
    for path in OutputStore(build_session(), arguments.output).superseded():
        print(path)
    return OK


def _cmd_check(arguments: Namespace) -> int:
    """Run the blocking rules and anomaly checks on the raw tables without building any models."""
    spark = build_session()
    market = Marketplace.open(spark, arguments.tables)
    output = OutputStore(spark, arguments.output)
    validation = layers.validate_raw(market, output, dict(arguments.row_bounds))
    report_df = output.quality.read("raw_anomaly_report")
    report_df.show(report_df.count(), truncate=False)
    output.quality.read("raw_quality_summary").orderBy("table_name").show(
        truncate=False
    )
    return OK if validation.success else CHECKS_FAILED


def _cmd_ingest_csv(arguments: Namespace) -> int:
    """Load the nine source CSV files as raw tables."""
    warehouse = Warehouse(build_session(), arguments.tables)
    return _print_load_summary(
        ingest_csv(arguments.csv, warehouse, splittable=arguments.splittable)
    )


def _extract(arguments: Namespace) -> int:
    """Load every table of a database schema as a raw table."""
    spark = build_session()
    properties = (
        json.loads(arguments.properties.read_text()) if arguments.properties else {}
    )
    database = SourceDatabase(spark, arguments.url, arguments.schema, properties)
    warehouse = Warehouse(spark, arguments.tables)
    return _print_load_summary(
        extract_schema(database, warehouse, renames=dict(arguments.rename))
    )


def _cmd_queries(_arguments: Namespace) -> int:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    return OK


def _cmd_query(arguments: Namespace) -> int:
    """Run one query, show its result and optionally save it."""
    query = QUERIES[arguments.name]
    spark = build_session()
    has_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        arguments.tables,
        **({"output_dir": arguments.output} if has_output_dir else {}),
    )
    if arguments.output:
        result_df = Warehouse(spark, f"{arguments.output}/results").replace(
            arguments.name, result_df
        )
    result_df.show(arguments.rows, truncate=False)
    return OK


def _cmd_sql(arguments: Namespace) -> int:
    """Run Spark SQL on the staging views, dimensions, facts and marts."""
    spark = build_session()
    load_marketplace(spark, arguments.tables).create_views(
        *STAGING_VIEWS, *STAR_TABLES, *MART_TABLES
    )
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)
    return OK


def _cmd_stream(arguments: Namespace) -> int:
    """Merge new files from the inbox directory into a live table."""
    market = Marketplace.open(build_session(), arguments.tables)
    job_inputs = Feeds(arguments.inbox, market, arguments.files_per_batch)
    table = JOBS[arguments.name](job_inputs, arguments.output)
    if arguments.every:
        table.start(processingTime=arguments.every).awaitTermination()
    else:
        table.catch_up()
        table.read().show(arguments.rows, truncate=False)
    return OK


def _print_load_summary(tables: dict[str, DataFrame]) -> int:
    for name, df in tables.items():
        print(f"{name:28} {df.count()} rows")
    return OK


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp as a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def row_bounds(text: str) -> tuple[str, tuple[int | None, int | None]]:
    """Parse ``TABLE=LOWEST:HIGHEST`` row count bounds for a raw table; both bounds are optional."""
    table, _, bounds = text.partition("=")
    if table not in RAW_VALUE_RULES:
        raise ValueError(table)
    min_rows, max_rows = (int(bound) if bound else None for bound in bounds.split(":"))
    return table, (min_rows, max_rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marketlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int], **positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    tables_help = "folder of raw tables, each named <table>.parquet"

    refresh = add_command(
        "refresh",
        _cmd_refresh,
        tables=tables_help,
        output="folder for all that the job stores",
    )
    refresh.add_argument(
        "--as-of", type=utc_time, help="analysis date; by default from the data"
    )
    refresh.add_argument(
        "--cutoff", action="store_true", help="drop orders from that date on"
    )
    refresh.add_argument(
        "--exclude-orders", nargs="+", default=[], help="ids that reports omit"
    )
    refresh.add_argument(
        "--extracted-at", type=utc_time, help="time of the load; by default now"
    )
    refresh.add_argument(
        "--quarantine", action="store_true", help="set bad raw rows aside"
    )
    refresh.add_argument(
        "--record-only", action="store_true", help="go on after failed checks"
    )

    increment = add_command(
        "increment",
        _cmd_increment,
        feed="folder with the new messages as raw_order_feed.parquet",
        output="folder of the facts and marts that follow the feed",
    )
    increment.add_argument(
        "--start-from", metavar="TABLES", help="first store this full extract"
    )

    add_command("superseded", _cmd_superseded, output="output folder of a refresh")

    check = add_command("check", _cmd_check, tables=tables_help)
    check.add_argument("--output", help="folder for the results")

    for command_parser in (refresh, check):
        command_parser.add_argument(
            "--row-bounds",
            type=row_bounds,
            action="append",
            default=[],
            metavar="TABLE=LOWEST:HIGHEST",
            help="accepted number of rows; by default at least one",
        )

    ingest = add_command(
        "ingest-csv",
        _cmd_ingest_csv,
        csv="folder with each <table>.csv",
        tables=tables_help,
    )
    ingest.add_argument(
        "--splittable",
        nargs="+",
        choices=SOURCE_SCHEMAS,
        default=[],
        metavar="TABLE",
        help="tables with no line breaks inside values, whose files many tasks can share",
    )

    extract = add_command(
        "extract",
        _extract,
        url="JDBC URL",
        schema="schema to extract",
        tables=tables_help,
    )
    extract.add_argument(
        "--properties", type=Path, help="JSON file of JDBC properties, e.g. user"
    )
    extract.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "RAW"),
        help="load a source table under another name",
    )

    add_command("queries", _cmd_queries)

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    query.add_argument(
        "tables", help="raw tables; for a report, also a refresh's output folder"
    )
    query.add_argument(
        "--output", help="folder for the result and all that the query stores"
    )

    sql = add_command(
        "sql",
        _cmd_sql,
        tables="output folder of a refresh, or raw tables",
        statement="the SQL",
    )

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("name", choices=JOBS)
    stream.add_argument(
        "inbox", help="folder in which each arriving table has its own folder"
    )
    stream.add_argument(
        "tables", help="folder of the raw tables that are taken as static"
    )
    stream.add_argument(
        "output", help="folder for the live table and the stream's progress"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    for output_parser in (increment, query, sql, stream):
        output_parser.add_argument(
            "--rows", type=int, default=20, help="number of rows to show"
        )
    return parser
