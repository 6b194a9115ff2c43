"""Tests for the customer and seller marts against hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from marketlens.functions.times import utc_literal
from marketlens.marts import rfm, sellers
from marketlens.plans.queries import marts_as_of_date
from marketlens.star.columns import CUSTOMER_UNIQUE_ID
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.tables import DAY, make_df, money

AS_OF = datetime(2018, 10, 1, 12)
SECOND = timedelta(seconds=1)
LATE_DELIVERY_TIME = 11 * DAY


def test_lifecycle_segments_change_after_90_180_and_365_inactive_days(source):
    expected = {90: "new", 91: "active", 180: "active", 181: "at_risk", 365: "at_risk"}
    expected[366] = "churned"
    for inactive_days in expected:
        source.order(f"o{inactive_days}", AS_OF - (inactive_days + 1) * DAY + SECOND)
    summary_df = source.market(as_of=AS_OF).customer_summary
    assert (
        collect_by_key(summary_df, "days_since_last_order", "customer_segment")
        == expected
    )


def test_customer_summary_counts_orders_once_and_reviews_once_per_address(source):
    other_address = (20010, "praia", "RJ")
    source.order(
        "a", AS_OF - 9 * DAY, person="u", prices=[70, 30], payments=[60, 40], scores=[5]
    )
    source.order(
        "b",
        AS_OF - DAY,
        person="u",
        prices=["0.05"],
        address=other_address,
        delivered_after=LATE_DELIVERY_TIME,
    )
    source.order("c", AS_OF, person="u", status="canceled", scores=[2])
    source.add("raw_customers", ("c-a", "u", 90010, "second address", "RS"))

    customer = source.market(as_of=AS_OF).customer_summary.first()
    assert (customer.total_orders, customer.late_orders, customer.pct_late_orders) == (
        2,
        1,
        50.0,
    )
    assert (customer.total_spend, customer.avg_order_value) == (
        money("100.05"),
        money("50.03"),
    )
    assert (customer.state, customer.avg_review_score, customer.customer_segment) == (
        "RJ",
        4.0,
        "active",
    )


def test_rfm_scores_break_ties_by_customer_id(source):
    for customer in "gfedcba":
        source.order(f"o-{customer}", person=customer)
    scores = collect_by_key(
        source.market().rfm_scores, CUSTOMER_UNIQUE_ID, *rfm.SCORE_COLUMNS
    )
    assert [scores[customer] for customer in "abcdefg"] == [
        (n, n, n) for n in (1, 1, 2, 2, 3, 4, 5)
    ]


def test_rfm_scores_map_to_segments_and_campaigns(spark):
    expected = {
        (4, 4, 4, 2, 45): ("champions", "loyalty_reward"),
        (4, 4, 3, 1, 29): ("loyal_customers", "loyalty_reward"),
        (4, 4, 3, 1, 30): ("loyal_customers", "second_purchase"),
        (4, 2, 5, 1, 60): ("promising", "second_purchase"),
        (4, 2, 5, 1, 61): ("promising", "nurture"),
        (3, 2, 5, 1, 99): ("potential_loyalists", "nurture"),
        (2, 3, 1, 1, 99): ("at_risk", "winback"),
        (2, 2, 5, 1, 99): ("lost", "reactivation"),
    }
    input_cols = [*rfm.SCORE_COLUMNS, "frequency", "recency_days"]
    scores_df = make_df(
        spark, ", ".join(f"{name} int" for name in input_cols), list(expected)
    ).withColumns(
        {
            CUSTOMER_UNIQUE_ID: F.lit("u"),
            "cohort_month": F.lit(date(2017, 11, 1)),
            "monetary": F.lit(0),
        }
    )
    segments_df = rfm.rfm_segments(scores_df, utc_literal(AS_OF))
    rows = collect_sorted_rows(segments_df, *input_cols, "rfm_segment", "campaign_type")
    assert {row[:5]: row[5:] for row in rows} == expected
    assert segments_df.first().months_since_first_order == 11


def test_cohort_retention_omits_months_without_returning_customers(source):
    for customer in "abc":
        source.order(
            f"first of {customer}", datetime(2018, 1, 31, 23, 59), person=customer
        )
    for order_id in ("second", "third"):
        source.order(order_id, datetime(2018, 3, 1), person="a")
    rates = collect_by_key(
        source.market().cohort_retention, "months_since_first", "retention_rate_pct"
    )
    assert rates == {0: 100.0, 2: 33.33}


def test_distinct_valid_review_scores_apply_to_every_seller_in_an_order(source):
    purchased_at = datetime(2018, 3, 5, 10)
    source.order(
        "shared",
        purchased_at,
        scores=[5, 5, 2, None],
        reviewed_after=timedelta(hours=-10),
    )
    source.add("raw_order_items", ("shared", 2, "p1", "s2", None, None, None))
    source.order(
        "early", purchased_at, scores=[1], reviewed_after=timedelta(hours=-10) - SECOND
    )
    scores_df = sellers.compute_review_scores(source.market().seller_measures)
    assert collect_by_key(scores_df, "seller_id", "avg_review_score") == {
        "s1": 3.5,
        "s2": 3.5,
    }


def test_seller_health_for_inactive_and_unreviewed_sellers(source):
    inactivity_cutoff = AS_OF - 91 * DAY
    source.order("a", inactivity_cutoff, scores=[4], prices=[1, 2, 3])
    source.order("b", inactivity_cutoff, scores=[4])
    source.order("c", inactivity_cutoff, delivered_after=LATE_DELIVERY_TIME)
    source.order("d", inactivity_cutoff, status="canceled")
    source.order("e", inactivity_cutoff + SECOND, seller="s2")
    source.seller("s2")
    inactive, unreviewed = sorted(source.market(as_of=AS_OF).seller_health.collect())

    assert (inactive.total_orders, inactive.cancelled_orders, inactive.state) == (
        4,
        1,
        None,
    )
    assert (inactive.delivery_rate_pct, inactive.on_time_rate_pct) == (75.0, 66.7)
    assert (inactive.health_score, inactive.health_tier, inactive.trend_status) == (
        74.1,
        "good",
        "inactive",
    )
    assert (inactive.recent_health_score, inactive.score_delta) == (24.0, -50.1)
    assert inactive.recent_total_orders is None
    assert (
        unreviewed.avg_review_score,
        unreviewed.health_score,
        unreviewed.health_tier,
    ) == (3.0, 84.0, "excellent")
    assert (
        unreviewed.trend_status,
        unreviewed.intervention_reason,
        unreviewed.state,
    ) == ("stable", None, "SP")


def test_tier_and_trend_determine_intervention_reason(spark):
    churn, outreach, check_in, review, monitor = sellers.INTERVENTION_REASONS
    expected = {
        (84.0, 74.0): ("excellent", "stable", None),
        (84.0, 73.9): ("excellent", "declining", None),
        (80.0, None): ("excellent", "inactive", churn),
        (60.0, 99.0): ("good", "stable", None),
        (59.9, 10.0): ("at_risk", "declining", check_in),
        (40.0, 40.0): ("at_risk", "stable", monitor),
        (39.9, 10.0): ("critical", "declining", outreach),
        (39.9, 39.9): ("critical", "stable", review),
    }
    unused_cols = ("avg_review_score", "on_time_rate_pct", *sellers.COUNT_COLUMNS)
    measures_df = (
        make_df(
            spark,
            "delivery_rate_pct double, recent_delivery_rate_pct double",
            list(expected),
        )
        .withColumns(
            {
                prefix + name: F.lit(0)
                for name in unused_cols
                for prefix in ("", "recent_")
            }
        )
        .withColumn("recent_total_orders", F.col("recent_delivery_rate_pct"))
        .withColumn("seller_id", F.lit("s"))
    )
    empty_sellers_df = make_df(spark, "seller_id string, state string, city string", [])
    policy = sellers.HealthPolicy(
        review_weight=0, on_time_weight=0, delivery_weight=100
    )
    health_df = sellers.seller_health(measures_df, empty_sellers_df, policy)
    label_cols = ("health_tier", "trend_status", "intervention_reason")
    rows = collect_sorted_rows(
        health_df, "health_score", "recent_total_orders", *label_cols
    )
    assert {row[:2]: row[2:] for row in rows} == expected


def test_orders_after_as_of_date_count_as_recent(spark, source):
    source.order("long ago", AS_OF - 400 * DAY, seller="gone")
    source.order("future", AS_OF + 200 * DAY, seller="coming", status="shipped")
    source.order("soon", AS_OF + 5 * DAY, seller="coming")
    rows = collect_sorted_rows(marts_as_of_date(spark, source.write(), as_of=AS_OF))
    assert Counter({label: member_count for _, label, member_count in rows}) == Counter(
        churned=1,
        new=1,
        lost=2,
        reactivation=2,
        excellent=1,
        good=1,
        inactive=1,
        stable=1,
    )


def test_cutoff_excludes_orders_on_or_after_as_of_date(source):
    source.order("before", AS_OF - SECOND)
    source.order("after", AS_OF)
    market = source.market(as_of=AS_OF, cutoff=True)
    assert collect_sorted_rows(market.delivered_orders, "order_id") == [("before",)]
    with pytest.raises(ValueError, match="analysis date"):
        source.market(cutoff=True)
