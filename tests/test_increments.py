"""Tests that facts and marts refreshed from the change feed match a full rebuild from the merged orders."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.definitions import build_definition_sql
from marketlens.plans.increments import IncrementalRefresh
from marketlens.plans.marketplace import DATE_DEPENDENT_LABELS
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import RAW_SCHEMAS
from tests.comparison import connect_duckdb, collect_sorted_rows


def copy_with_feed_merged(data_dir: str, output_dir: Path) -> str:
    """Copy the raw tables, upserting the latest change feed record for each order into ``raw_orders``."""
    for name in RAW_SCHEMAS.keys() - {"raw_orders"}:
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    feed = pq.read_table(f"{data_dir}/raw_order_feed.parquet").sort_by("feed_sequence")
    records = filter(None, feed["record"].to_pylist())
    latest_records = {
        record["order_id"]: record
        for record in records
        if record["order_id"] is not None
    }
    orders = pq.read_table(f"{data_dir}/raw_orders.parquet")
    merged_rows = [
        row for row in orders.to_pylist() if row["order_id"] not in latest_records
    ]
    merged_rows.extend(latest_records.values())
    pq.write_table(
        pa.Table.from_pylist(merged_rows, orders.schema),
        output_dir / "raw_orders.parquet",
    )
    return str(output_dir)


def get_expected_label_changes(before_dir: str, after_dir: str) -> list[tuple]:
    def get_labels(data_dir: str) -> dict[tuple, str]:
        with connect_duckdb(data_dir) as connection:
            marts = {
                name: connection.sql(build_definition_sql(name)).df()
                for name in DATE_DEPENDENT_LABELS
            }
        return {
            (dimension, member): label
            for name, mart in marts.items()
            for dimension in DATE_DEPENDENT_LABELS[name]
            for member, label in zip(mart.iloc[:, 0], mart[dimension], strict=True)
        }

    old_labels = get_labels(before_dir)
    new_labels = get_labels(after_dir)
    comparisons = [
        (*key, old_labels.get(key), new_labels.get(key))
        for key in sorted(old_labels | new_labels)
    ]
    return [row for row in comparisons if row[2] != row[3]]


def test_incremental_refresh_does_not_scan_items_of_unchanged_orders(
    spark, source, stored_plans
):
    source.order("unchanged", scores=[4])
    data_dir = source.write()
    refresh = IncrementalRefresh(spark)
    refresh.start(data_dir)
    stored_plans.clear()
    refresh.apply(read_raw(spark, data_dir, "raw_order_feed"))
    assert "/extract/seller_orders/" in stored_plans["seller_health"]
    assert [
        name for name, plan in stored_plans.items() if "/extract/fact_orders/" in plan
    ] == []
    assert collect_sorted_rows(
        refresh.tables()["seller_health"], "seller_id", "total_orders"
    ) == [("s1", 1)]
