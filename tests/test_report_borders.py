"""Boundary tests for reports, with hand-computed cases on both sides of each threshold."""

from datetime import date, datetime, timedelta

import pytest

from marketlens.marts.queries import seller_health_backfill
from marketlens.reports import queries, reviews
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.tables import DAY, RawDataBuilder, make_df, money

SECOND = timedelta(seconds=1)
MARCH = datetime(2018, 3, 1)


def make_address(state: str) -> tuple:
    return 1037, "vila", state


def add_buyers(
    source: RawDataBuilder,
    group: str,
    num_customers: int,
    num_repeat: int = 0,
    **order_kwargs,
) -> None:
    """Add customers with one order each; the first ``num_repeat`` also place an unpaid order a day later."""
    for i in range(num_customers):
        customer = f"{group}-{i}"
        source.order(customer, MARCH, person=customer, **order_kwargs)
        if i < num_repeat:
            source.order(
                f"{customer}-again",
                MARCH + DAY,
                person=customer,
                payments=[],
                **order_kwargs,
            )


def test_kpi_overview(spark, source):
    source.order(
        "a", person="u", prices=[10, "20.25"], scores=[5, 2], delivered_after=11 * DAY
    )
    source.order("b", person="v", prices=[None, 40], scores=[1], reviewed_after=-DAY)
    source.order("unpaid", person="u", payments=[])
    source.order("only unpaid", person="w", payments=[])
    source.order("shipped", person="v", status="shipped")
    # The review join duplicates both items of order "a", giving six rows, five prices and four scores.
    expected = (2, 2, money(101), money("20.10"), 66.7, 3.5, 33.3)
    assert collect_sorted_rows(queries.kpi_overview(spark, source.write())) == [
        expected
    ]


@pytest.fixture
def three_states(source) -> str:
    add_buyers(
        source, "prompt", 75, 10, address=make_address("SP"), freight=10, scores=[5]
    )
    late_order_kwargs = {"delivered_after": 13 * DAY, "freight": 30, "scores": [1]}
    add_buyers(source, "slow", 25, address=make_address("SP"), **late_order_kwargs)
    add_buyers(source, "far", 120, address=make_address("XX"), seller="gone")
    add_buyers(source, "few", 99, address=make_address("RJ"), seller="gone")
    for seller in ("s1", "s2", "s3"):
        source.seller(seller)
    source.add("state_lookup", ("SP", "São Paulo", -22.0, -48.0, "Southeast"))
    return source.write()


def test_state_scorecard_requires_at_least_100_customers(spark, three_states):
    # Seller s1 has 110 orders, 85 on time, and a mean review score of 4.09: 32.72 + 27.055 + 25 points.
    known_state, unknown_state = collect_sorted_rows(
        queries.state_scorecard(spark, three_states)
    )
    assert known_state[:8] == ("SP", "São Paulo", -22.0, -48.0, "Southeast", 100, 3, 33)
    assert known_state[8:] == (100, 7.0, money(15), 25.0, 4.0, 84.8, 90.0)
    assert unknown_state == (
        "XX",
        "XX",
        0,
        0,
        None,
        120,
        0,
        None,
        120,
        5.0,
        0,
        0,
        None,
        None,
        100.0,
    )


def test_state_metrics_are_min_max_scaled_with_single_value_at_midpoint(
    spark, three_states
):
    index_df = queries.state_metric_index(spark, three_states).filter(
        "metric != 'at_risk_pct'"
    )
    assert collect_sorted_rows(index_df) == [
        ("SP", "avg_health_score", 84.8, 0.5),
        ("SP", "avg_review_score", 4.0, 0.5),
        ("SP", "customer_per_seller", 33.0, 0.5),
        ("SP", "customers", 100.0, 0.0),
        ("SP", "late_pct", 25.0, 1.0),
        ("XX", "customers", 120.0, 1.0),
        ("XX", "late_pct", 0.0, 0.0),
    ]


def test_first_order_churn_requires_at_least_100_customers(spark, three_states):
    expected = [("SP", 100, 25.0, money(15), 90.0), ("XX", 120, 0.0, money(0), 100.0)]
    assert (
        collect_sorted_rows(queries.first_order_churn(spark, three_states)) == expected
    )


def test_top_15_states_break_ties_by_state_code(spark, source):
    customer_counts = {f"S{n:02d}": 101 + n for n in range(14)} | {
        "T1": 100,
        "T2": 100,
        "U": 99,
        "A": 300,
    }
    for state, count in customer_counts.items():
        source.add(
            "raw_customers",
            *[(None, f"u{n}", *make_address(state)) for n in range(count)],
        )
        if state != "A":
            source.seller(state, make_address(state))
    ranked_df = queries.underserved_states(spark, source.write())
    assert collect_sorted_rows(
        ranked_df, "position", "state", "in_top_15", "customer_per_seller"
    )[13:] == [
        (14, "S00", True, 101),
        (15, "T1", True, 100),
        (16, "T2", False, 100),
        (17, "A", False, None),
    ]


def test_top_20_categories_break_ties_by_name(spark, source):
    repeat_counts = {f"top{n}": 2 for n in range(19)} | {"tied_a": 1, "tied_b": 1}
    for category, count in repeat_counts.items():
        source.product(category, category)
        add_buyers(source, category, 50, count, product=category)
    rows = collect_sorted_rows(
        queries.top_repeat_categories(spark, source.write()).filter("position >= 20")
    )
    assert rows == [("tied_a", 20, "Tied A", 50, 2.0, pytest.approx(3.9))]


def test_category_opportunity_requires_50_customers_and_exceeding_both_averages(
    spark, source
):
    category_specs = dict(
        a=(50, 15, 40), b=(50, 10, 30), c=(50, 15, 10), d=(49, 0, 20), e=(49, 0, 9)
    )
    for category, (num_customers, num_repeat, price) in category_specs.items():
        source.product(category, category)
        add_buyers(
            source,
            category,
            num_customers,
            num_repeat,
            product=category,
            prices=[price],
        )
    # The first item has no category, so the second item makes this the 50th customer of category "d".
    source.order("mixed", product="unknown")
    for item_id, product in enumerate("da", start=2):
        source.add(
            "raw_order_items", ("mixed", item_id, product, "s1", None, None, None)
        )

    data_dir = source.write()
    assert collect_sorted_rows(queries.category_repeat_rate(spark, data_dir)) == [
        ("a", 50, 15, 30.0, 20.0, True),
        ("b", 50, 10, 20.0, 20.0, False),
        ("c", 50, 15, 30.0, 20.0, True),
        ("d", 50, 0, 0.0, 20.0, False),
    ]
    # Revenues are 2,000, 1,500, 980 and 500.
    opportunities_df = queries.category_opportunity(spark, data_dir).filter(
        "is_opportunity"
    )
    assert collect_sorted_rows(opportunities_df) == [
        ("a", 51, money(2000), 50, 30.0, 20.0, money(1240), True)
    ]


def test_backfill_treats_orders_under_91_days_old_at_month_end_as_recent(spark, source):
    june = datetime(2018, 6, 1)
    source.order("a", june - 91 * DAY + SECOND, seller="just recent")
    source.order("b", june - 91 * DAY, seller="just idle")
    source.order("c", june - SECOND, seller="new")
    history_df = seller_health_backfill(spark, source.write())
    assert collect_sorted_rows(
        history_df, "as_of", "seller_id", "recent_health_score", "trend_status"
    ) == [
        (date(2018, 4, 1), "just idle", 84.0, "stable"),
        (date(2018, 4, 1), "just recent", 84.0, "stable"),
        (date(2018, 6, 1), "just idle", 24.0, "inactive"),
        (date(2018, 6, 1), "just recent", 84.0, "stable"),
        (date(2018, 6, 1), "new", 84.0, "stable"),
    ]


def test_seller_move_windows_include_start_and_exclude_end(spark, source):
    for zip_prefix, extracted_at in {1: MARCH - 200 * DAY, 2: MARCH}.items():
        source.add(
            "raw_seller_extracts", ("s1", zip_prefix, "vila", "SP", extracted_at)
        )
    source.seller("s1", (2, "renamed", "SP"))
    offsets = [
        -90 * DAY - SECOND,
        -90 * DAY,
        -SECOND,
        0 * DAY,
        90 * DAY - SECOND,
        90 * DAY,
    ]
    for i, offset in enumerate(offsets):
        source.order(f"o{i}", MARCH + offset, prices=[1, 2], delivered_after=2**i * DAY)
    expected = ("s1", MARCH, "00001", "00002", 2, 2, 3.0, 12.0, 0.0, 50.0)
    assert collect_sorted_rows(queries.seller_move_impact(spark, source.write())) == [
        expected
    ]


def test_distance_bands_use_seller_address_at_purchase_time(spark, source):
    # A degree of longitude on the equator is 111.195 km.
    for zip_prefix, km in enumerate(
        [0, 99.9, 100.1, 499.9, 500.1, 999.9, 1000.1, 30_000]
    ):
        source.add("raw_geolocation", (zip_prefix, 0.0, km / 111.195, "vila", "SP"))
        source.order(
            f"o{zip_prefix}",
            MARCH,
            address=(zip_prefix, "vila", "SP"),
            freight=zip_prefix,
        )
    source.order(
        "before the seller", MARCH - SECOND, address=(0, "vila", "SP"), freight=9
    )
    source.add("raw_seller_extracts", ("s1", 0, "vila", "SP", MARCH))
    source.seller("s1", (6, "vila", "SP"))
    bands_df = queries.shipping_distance_bands(spark, source.write())
    assert collect_by_key(bands_df, "band", "items", "avg_freight") == {
        "0-100": (2, 0.5),
        "100-500": (2, 2.5),
        "500-1000": (2, 4.5),
        "1000+": (1, 6.0),
        "unknown": (2, 8.0),
    }


def test_product_review_scores_count_each_valid_review_once(spark, source):
    source.order(
        "a", prices=[1, 2], scores=[2, 3, None], reviewed_after=timedelta(hours=-10)
    )
    source.order("b", scores=[5])
    source.order("early", scores=[1], reviewed_after=timedelta(hours=-10) - SECOND)
    assert collect_sorted_rows(
        queries.product_review_scores(spark, source.write())
    ) == [("p1", 3, 3.33, 33.3)]


def test_late_item_is_attributed_to_seller_only_if_shipped_after_deadline(
    spark, source
):
    source.order("punctual", MARCH)
    source.order("late", MARCH, prices=[], delivered_after=11 * DAY)
    for deadline in (MARCH + DAY - SECOND, MARCH + DAY, MARCH + 2 * DAY, "soon"):
        source.add(
            "raw_order_items", ("late", 1, "p1", "s1", str(deadline), None, None)
        )
    assert collect_sorted_rows(queries.late_delivery_causes(spark, source.write())) == [
        ("s1", 5, 4, 1, 2, 1)
    ]


def test_terms_count_once_per_review_and_bigrams_span_only_whitespace(spark):
    # Synthetic reviews. One encodes its accent as a Unicode combining character.
    rows = [("a", 1, "NÃO veio, não\r\n veio"), ("a", 1, "NÃO veio, não\r\n veio")]
    rows += [
        (None, 2, "não veio bem"),
        ("c", 3, "nao-veio bem"),
        ("d", 5, "veio 1 bem"),
    ]
    rows += [("e", None, "não"), ("f", 1, "10!"), ("g", 1, None)]
    schema = "review_id string, review_score int, review_comment_message string"
    reviews_df = make_df(spark, schema, rows)
    assert collect_sorted_rows(reviews.complaint_terms(reviews_df, min_reviews=2)) == [
        ("bem", 3, 1, 10 / 3, 2 / 3),
        ("não", 2, 2, 1.5, 2.0),
        ("não veio", 2, 2, 1.5, 2.0),
        ("veio", 4, 2, 2.75, 1.0),
        ("veio bem", 2, 1, 2.5, 1.0),
    ]
    non_negative_terms_df = reviews.complaint_terms(
        reviews_df.filter("review_score > 2"), min_reviews=2
    )
    assert collect_by_key(non_negative_terms_df, "term", "negative_lift") == {
        "bem": None,
        "veio": None,
    }
