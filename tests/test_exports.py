"""Test exports, reading output files without Spark as downstream consumers would."""

import csv
import json
from pathlib import Path

from marketlens.exports import dashboard, sellers
from marketlens.exports.sellers import SellerFilter
from marketlens.plans import layers
from marketlens.plans.output import OutputStore
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.tables import make_df


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob("part-*"))


def read_part_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in list_part_files(output_dir)
        for line in part.read_text("utf-8").splitlines()
    ]


def test_sellers_without_intervention_reason_require_mode_all_and_state_filter(spark):
    sellers_df = make_df(
        spark,
        "seller_id string, state string, health_score double, intervention_reason string",
        [
            ("fine", "SP", 90.0, None),
            ("weak", "SP", 45.0, "why"),
            ("far", "RJ", 44.9, "why"),
        ],
    )

    def get_seller_ids(**filters) -> set[str]:
        filtered_df = sellers.filter_sellers(sellers_df, SellerFilter(**filters))
        return {row.seller_id for row in filtered_df.collect()}

    assert get_seller_ids() == get_seller_ids(mode="all") == {"weak", "far"}
    assert get_seller_ids(mode="all", state="SP") == {"fine", "weak"}
    assert (
        get_seller_ids(state="SP") == get_seller_ids(score_range=(45, 45)) == {"weak"}
    )


def test_dashboard_uses_packed_ids_for_joins_and_counts(spark, source, monkeypatch):
    source.order("only", scores=[4])
    monkeypatch.setattr(dashboard, "assemble", lambda reports, _: reports)
    monkeypatch.setattr(dashboard, "write_document", lambda reports, _: reports)
    market = source.market().share_facts().store("purchase_history")
    reports = layers.publish_dashboard(market, OutputStore(spark))
    assert all(
        "unhex(" in get_physical_plan(reports[name])
        for name in ("kpi", "geo", "monthly", "cats")
    )
    assert collect_sorted_rows(reports["kpi"], "total_orders", "unique_customers") == [
        (1, 1)
    ]
