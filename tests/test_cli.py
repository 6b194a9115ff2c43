"""Test the command-line interface."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from marketlens import cli
from marketlens.catalogue import QUERIES
from marketlens.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object) -> tuple[int, list[str]]:
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out.splitlines()

    return run_command


def test_refresh_exits_nonzero_when_validation_fails(run, empty_dir, tmp_path):
    exit_code, lines = run(
        "refresh", empty_dir, tmp_path, "--row-bounds", "raw_orders=0:"
    )
    assert exit_code == cli.CHECKS_FAILED
    assert lines[1].split(maxsplit=2) == [
        "raw_validation",
        "failed",
        "37 checks passed, 7 failed",
    ]
    assert [line.split()[1] for line in lines[2:]] == ["skipped"] * 5


def test_check_reports_anomalies_but_fails_only_on_rule_violations(run, source):
    source.order("o", scores=[5], payments=[6000])
    source.seller("s1")
    assert run("check", source.write())[0] == cli.CHECKS_FAILED

    source.product("p1", "casa")
    exit_code, lines = run("check", source.write())
    assert exit_code == cli.OK
    assert "|high_value_payments|payment|1|Low|" in "".join(lines).replace(" ", "")


def test_queries_lists_every_query_with_description(run):
    _, lines = run("queries")
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_increment_reports_label_changes(run, source, tmp_path):
    source.order("o", status="shipped")
    delivered_order = ("o", "c-o", "delivered", *source.rows["raw_orders"][0][3:])
    source.add("raw_order_feed", (1, datetime(2018, 3, 10), delivered_order, None))
    _, lines = run(
        "increment", source.write(), tmp_path, "--start-from", source.write()
    )
    assert "|customer_segment|u-o|NULL|new|" in "".join(lines).replace(" ", "")


def test_sql_resolves_models_by_name(run, source):
    source.order("o", prices=[40, 2])
    statement = (
        "SELECT sum(price) FROM fact_orders JOIN seller_health USING (seller_id)"
    )
    assert "|42.00     |" in run("sql", source.write(), statement)[1]


def test_ingest_csv_loads_files_and_reports_row_counts(run, tmp_path):
    for name, schema in SOURCE_SCHEMAS.items():
        csv_lines = [",".join(schema.names), ",".join("1" * len(schema))]
        (tmp_path / f"{name}.csv").write_text("\r\n".join(csv_lines))
    _, lines = run("ingest-csv", tmp_path, tmp_path / "tables")
    assert [line.split() for line in lines] == [
        [name, "1", "rows"] for name in SOURCE_SCHEMAS
    ]


def test_extract_loads_jdbc_tables_and_reports_row_counts(
    spark, run, database_url, tmp_path
):
    spark.range(3).write.jdbc(database_url, "SHOP.THINGS")
    properties_path = tmp_path / "jdbc.json"
    properties_path.write_text('{"fetchsize": "2"}')
    options = ("--properties", properties_path, "--rename", "THINGS", "raw_things")
    _, lines = run("extract", database_url, "SHOP", tmp_path, *options)
    assert [line.split() for line in lines] == [["raw_things", "3", "rows"]]


def test_timestamps_are_parsed_as_utc():
    assert cli.utc_time("2018-08-01") == datetime(2018, 8, 1)
    assert cli.utc_time("2018-07-31T21:00:00-03:00") == datetime(2018, 8, 1)
