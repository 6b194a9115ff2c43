"""Tests for the SCD Type 2 history of seller addresses."""

from datetime import datetime

import pytest

from marketlens.functions.times import utc_literal
from marketlens.plans import layers
from marketlens.plans.output import OutputStore
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.star.facts import seller_location_at_sale
from marketlens.star.seller_history import SellerHistory
from tests.comparison import collect_sorted_rows
from tests.tables import DAY, make_df

RUN_TIMES = [datetime(2018, month, 1) for month in range(1, 6)]


@pytest.fixture
def history(spark, tmp_path) -> SellerHistory:
    return SellerHistory(spark, str(tmp_path / "history"))


def make_sellers_df(spark, *cities: str | None):
    schema = "seller_id string, zip_code string, city string, state string"
    return make_df(spark, schema, [("s", "01037", city, "SP") for city in cities])


def collect_versions(history: SellerHistory) -> list[tuple]:
    return collect_sorted_rows(history.read(), "valid_from", "valid_to", "city")


def test_tracks_seller_update_delete_and_reinsert(spark, history):
    for run_time, cities in zip(
        RUN_TIMES, [["A"], ["B"], [], ["B"], ["B"]], strict=True
    ):
        history.merge_current(make_sellers_df(spark, *cities), run_time)
    expected = [
        (RUN_TIMES[0], RUN_TIMES[1], "A"),
        (RUN_TIMES[1], RUN_TIMES[2], "B"),
        (RUN_TIMES[3], None, "B"),
    ]
    assert collect_versions(history) == expected

    history.merge_current(make_sellers_df(spark, "B"), RUN_TIMES[4])
    change_counts = [
        (1, 0, 0, 0, 1),
        (0, 1, 0, 0, 1),
        (0, 0, 0, 1, 0),
        (0, 0, 1, 0, 1),
        (0, 0, 0, 0, 1),
    ]
    expected_changes = [
        (run_time, *counts)
        for run_time, counts in zip(RUN_TIMES, change_counts, strict=True)
    ]
    assert collect_sorted_rows(history.changes_by_run()) == expected_changes


def test_change_after_unchanged_loads_is_valid_from_its_load_time(
    spark, source, tmp_path
):
    source.order("between", RUN_TIMES[2], seller="s")
    for run_time, city in zip([*RUN_TIMES, RUN_TIMES[4]], "AAAABB", strict=True):
        sellers_df = make_df(
            spark, RAW_SCHEMAS["raw_sellers"].toDDL(), [("s", 1037, city, "SP")]
        )
        layers.write_raw_load(
            OutputStore(spark, str(tmp_path)), {"raw_sellers": sellers_df}, run_time
        )
        layers.snapshot_last_load(OutputStore(spark, str(tmp_path)))

    history = OutputStore(spark, str(tmp_path)).seller_history
    assert collect_versions(history) == [
        (RUN_TIMES[0], RUN_TIMES[4], "A"),
        (RUN_TIMES[4], None, "B"),
    ]
    sales_df = seller_location_at_sale(source.market().fact_orders, history.read())
    assert collect_sorted_rows(sales_df, "city") == [("A",)]


def test_comparison_is_null_safe_and_deduplication_prefers_null(spark, history):
    for run_time, cities in zip(RUN_TIMES, [[None], ["A", None], [""]], strict=False):
        history.merge_current(make_sellers_df(spark, *cities), run_time)
    assert collect_versions(history) == [
        (RUN_TIMES[0], RUN_TIMES[2], None),
        (RUN_TIMES[2], None, ""),
    ]


def test_rerun_without_timestamp_does_not_add_or_delay_versions(spark, history):
    history.merge_current(make_sellers_df(spark, "A"), RUN_TIMES[0])
    history.merge_current(make_sellers_df(spark, "A"), RUN_TIMES[0])
    history.merge_current(make_sellers_df(spark, "A"))
    history.merge_current(make_sellers_df(spark, "B"))
    assert collect_versions(history) == [
        (RUN_TIMES[0], RUN_TIMES[0] + DAY, "A"),
        (RUN_TIMES[0] + DAY, None, "B"),
    ]


def test_rejects_changes_at_already_recorded_timestamp(spark, history):
    history.merge_current(make_sellers_df(spark, "A"), RUN_TIMES[1])
    with pytest.raises(ValueError, match="cannot change"):
        history.merge_current(make_sellers_df(spark, "B"), RUN_TIMES[1])
    assert collect_versions(history) == [(RUN_TIMES[1], None, "A")]
