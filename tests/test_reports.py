"""Tests for reports against hand-computed results, and for approximations against exact values."""

import math
from datetime import datetime

import pytest

from marketlens.marts.queries import approx_rfm_scores
from marketlens.marts.rfm import MEASURE_COLUMNS, SCORE_COLUMNS
from marketlens.reports import categories, queries, sales, states
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.tables import make_df, money

APPROX_REPORT_FIXTURES = ["messy_dir", "large_sample_dir", "empty_dir"]


def test_second_review_double_counts_revenue_unless_once_per_item(source):
    source.order("twice", prices=[100], scores=[5])
    source.add(
        "raw_order_reviews", ("later", "twice", 2, None, None, "2018-04-01", None)
    )
    source.order("unreviewed", prices=[10])
    source.order("unpaid", prices=[1000], payments=[])

    def collect_monthly_revenue(**options) -> list[tuple]:
        return collect_sorted_rows(
            sales.monthly_revenue(source.market(**options).order_tallies)
        )

    assert collect_monthly_revenue() == [("2018-03", 2, money(210), 3.5)]
    assert collect_monthly_revenue(once_per_item=True) == [
        ("2018-03", 2, money(110), 3.5)
    ]
    assert collect_monthly_revenue(excluded_orders=("twice",)) == [
        ("2018-03", 1, money(10), None)
    ]


def test_repeat_customer_counts_in_each_state_unless_once_per_person(source):
    source.order("first", datetime(2018, 1, 1), person="u")
    source.order(
        "second", datetime(2018, 2, 1), person="u", address=(20010, "praia", "RJ")
    )
    assert collect_sorted_rows(source.market().rfm_by_state, "state") == [
        ("RJ",),
        ("SP",),
    ]
    assert collect_sorted_rows(
        source.market(once_per_person=True).rfm_by_state, "state"
    ) == [("RJ",)]


def test_revenue_cube_subtotals_count_distinct_orders(spark, source):
    source.product("p1", "home")
    source.product("p2", "toys")
    for order_id in ("plain", "two states"):
        source.order(order_id, datetime(2018, 3, 1))
        source.add("raw_order_items", (order_id, 2, "p2", "s1", None, None, None))
    source.add("raw_customers", ("c-two states", "u", 1, "praia", None))

    cube_df = queries.revenue_cube(spark, source.write()).filter("month = '(all)'")
    order_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(cube_df, "category", "state", "orders")
    }
    assert order_counts == {
        (category, state): 1 if state == "(unknown)" else 2
        for category in ("home", "toys", "(all)")
        for state in ("SP", "(unknown)", "(all)")
    }


def test_bundles_count_baskets_not_items(spark):
    baskets = {"o1": "aab", "o2": "ab", "o3": "a", "o4": "c"}
    rows = [
        (order_id, category)
        for order_id, basket in baskets.items()
        for category in basket
    ]
    bundles_df = categories.category_bundles(
        make_df(spark, "order_id string, category string", rows)
    )
    assert collect_sorted_rows(bundles_df) == [
        ("a", "b", 2, 2 / 3, 4 / 3),
        ("b", "a", 2, 1.0, 4 / 3),
    ]


def test_zero_variance_churn_driver_has_null_slope_and_strength(spark):
    schema = (
        "late_rate_pct double, avg_freight_first_order double, churn_rate_pct double"
    )
    churn_df = make_df(
        spark, schema, [(0.0, 9.0, 90.0), (10.0, 9.0, 90.5), (20.0, None, 91.0)]
    )
    assert collect_by_key(
        states.churn_drivers(churn_df), "driver", "states", "slope", "strength"
    ) == {
        "late_rate_pct": (3, pytest.approx(0.05), "weak/no"),
        "avg_freight_first_order": (2, None, None),
    }
