"""Tests for staging, dimension and fact tables against hand-computed results."""

from datetime import datetime, timedelta
from marketlens.staging.queries import stg_order_payments
from marketlens.star import facts
from tests.comparison import collect_by_key, collect_sorted_rows
from tests.tables import DAY, money

HOUR = timedelta(hours=1)


def test_customers_are_deduplicated_after_zip_code_normalization(source):
    for zip_prefix in (1037, 1037, 10370123, 10370999, None):
        source.add("raw_customers", ("c", "u", zip_prefix, "vila", "SP"))
    assert collect_sorted_rows(source.market().stg_customers, "zip_code") == [
        (None,),
        ("01037",),
        ("10370",),
    ]


def test_untranslated_category_falls_back_to_original_name(source):
    for product_id, category in {
        "a": "casa",
        "b": "livros",
        "c": "outros",
        "d": None,
    }.items():
        source.product(product_id, category)
    source.add(
        "raw_category_translation",
        *[("casa", "home")] * 2,
        ("livros", None),
        (None, "x"),
    )
    category_names = collect_by_key(
        source.market().dim_products, "product_id", "product_category_name_english"
    )
    assert category_names == {"a": "home", "b": "livros", "c": "outros", "d": None}


def test_geolocation_points_are_deduplicated_unless_city_spelling_differs(source):
    for zip_prefix, cities in {
        1: ("vila", "vila", "vila"),
        2: ("vila", "VILA", "vila"),
    }.items():
        for latitude, city in zip((-10.0, -10.0, -13.0), cities, strict=True):
            source.add("raw_geolocation", (zip_prefix, latitude, -40.0, city, "SP"))
    centroids = collect_by_key(source.market().zip_centroids, "zip_code", "latitude")
    assert centroids == {"00001": -11.5, "00002": -11.0}


def test_payment_total_is_repeated_on_every_order_item(source):
    source.order("split", prices=[70, 30], payments=[60, 40])
    source.order("unpaid", payments=[])
    source.order("no items", prices=[], payments=[5])
    totals = collect_sorted_rows(
        source.market().fact_orders, "order_id", "total_payment_value"
    )
    assert totals == [("split", money(100)), ("split", money(100)), ("unpaid", None)]


def test_delivery_days_and_is_late_use_timestamps_not_dates(source):
    purchased_at = datetime(2018, 1, 1, 23)
    source.order(
        "overnight", purchased_at, delivered_after=2 * HOUR, promised_after=HOUR
    )
    source.order(
        "on the dot", purchased_at, delivered_after=3 * DAY, promised_after=3 * DAY
    )
    source.order("no time", purchased_at, delivered_after=None)
    source.add("raw_order_items", ("no order", 1, "p1", "s1", None, None, None))
    assert collect_by_key(
        source.market().fact_orders, "order_id", "delivery_days", "is_late"
    ) == {
        "overnight": (0, True),
        "on the dot": (3, False),
        "no time": (None, False),
        "no order": (None, False),
    }


def test_null_review_score_maps_to_negative_sentiment(source):
    source.order("o", scores=[4, 3, 2, None])
    sentiments = collect_by_key(
        source.market().fact_reviews, "review_score", "sentiment"
    )
    assert sentiments == {4: "positive", 3: "neutral", 2: "negative", None: "negative"}


def test_analysis_date_is_one_day_after_latest_order_with_items(source):
    latest_purchase_time = datetime(2018, 5, 1, 21, 36)
    source.order("earlier", latest_purchase_time - DAY)
    source.order("latest", latest_purchase_time, status="canceled")
    source.order("empty", latest_purchase_time + DAY, prices=[])
    assert source.market().analysis_date == str(latest_purchase_time + DAY)

    for i in range(facts.LATEST_ORDERS_LIMIT):
        source.order(f"empty {i}", latest_purchase_time + 2 * DAY, prices=[])
    assert source.market().analysis_date == str(latest_purchase_time + DAY)
