"""The order and review fact tables, and business definitions shared by marts and reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ids import id_as_string
from marketlens.functions.labels import first_match
from marketlens.functions.rounding import MONEY_TYPE
from marketlens.functions.text import surrogate_key
from marketlens.functions.times import days_interval, whole_days_between
from marketlens.operators.joins import (
    join_summary,
    point_in_time_join,
    skew_safe_left_join,
)
from marketlens.staging.models import ORDER_TIMESTAMP_COLUMNS
from marketlens.star.columns import (
    ADDRESS_COLUMNS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)

SENTIMENTS = ("positive", "neutral", "negative")
NEUTRAL_SCORE = 3

# Number of recent orders to check for the analysis date before falling back to all orders.
LATEST_ORDERS_LIMIT = 50


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order into the total value and maximum number of installments."""
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").cast(MONEY_TYPE).alias("total_payment_value"),
            F.max("payment_installments").alias("max_installments"),
        )
    )


def ordered_items(
    items: DataFrame, orders: DataFrame, hot_keys: Collection[str] = ()
) -> DataFrame:
    """Left join items to their order rows and add delivery metrics, keeping orphaned items.

    This is the order fact without its surrogate key and payments. ``is_late`` is false if the
    actual or estimated delivery date is missing. ``hot_keys`` are order IDs that are heavily
    duplicated in ``orders``.
    """
    purchased_at = F.col(PURCHASED_AT)
    delivered_at = F.col(DELIVERED_AT)
    estimated_at = F.col(ESTIMATED_DELIVERY_AT)
    enriched_orders = orders.withColumns(
        {
            "delivery_days": whole_days_between(purchased_at, delivered_at),
            "estimated_delivery_days": whole_days_between(purchased_at, estimated_at),
            "is_late": delivered_at > estimated_at,
        }
    )
    return skew_safe_left_join(items, enriched_orders, "order_id", hot_keys).fillna(
        False, "is_late"
    )


def fact_orders(
    items: DataFrame, payment_totals: DataFrame, skew_free: bool = False
) -> DataFrame:
    """Build the order fact by adding a surrogate key and payment totals to the ordered items.

    The payment total repeats on each item of an order, so it must not be summed at this grain.
    Set ``skew_free`` if ``items`` has no hot order IDs.
    """
    return join_summary(items, payment_totals, "order_id", "left", skew_free).select(
        surrogate_key(id_as_string(items, "order_id"), "order_item_id").alias(
            "order_item_sk"
        ),
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "seller_id",
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS,
        "shipping_limit_date",
        "price",
        "freight_value",
        "total_payment_value",
        "max_installments",
        "delivery_days",
        "estimated_delivery_days",
        "is_late",
    )


def fact_reviews(
    reviews: DataFrame, orders: DataFrame, hot_keys: Collection[str] = ()
) -> DataFrame:
    """Left join reviews to their order rows, adding the customer ID and a sentiment label.

    A review with a null score is labelled negative.
    """
    score = F.col("review_score")
    rules = {"positive": score > NEUTRAL_SCORE, "neutral": score == NEUTRAL_SCORE}
    sentiment = first_match(rules, "negative")
    return skew_safe_left_join(
        reviews, orders.select("order_id", "customer_id"), "order_id", hot_keys
    ).select(
        "review_id",
        "order_id",
        "customer_id",
        "review_score",
        sentiment.alias("sentiment"),
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def analysis_date(fact: DataFrame) -> str | None:
    """Return the as-of timestamp for the marts: 24 hours after the latest purchase.

    Anchoring it to the data keeps historical datasets from looking inactive. It is returned as a
    string that Spark parses losslessly, because it may exceed Python's ``datetime.max``.
    """
    return fact.agg((F.max(PURCHASED_AT) + days_interval(1)).cast("string")).first()[0]


def get_latest_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items of the most recent orders with their purchase time, without a shuffle.

    A non-empty result always includes the latest purchase in the whole order fact.
    """
    purchase_times = orders.select("order_id", PURCHASED_AT).filter(
        F.col("order_id").isNotNull()
    )
    latest_orders = purchase_times.orderBy(F.desc_nulls_last(PURCHASED_AT)).limit(
        LATEST_ORDERS_LIMIT
    )
    return items.join(F.broadcast(latest_orders), "order_id")


def is_delivered() -> Column:
    """Check whether the order status is exactly ``delivered``."""
    return F.col("order_status") == "delivered"


def is_valid_review(created_at: Column | str = "review_creation_date") -> Column:
    """Check whether the review was created on or after the calendar date of the purchase."""
    return F.to_date(created_at) >= F.to_date(PURCHASED_AT)


def deliveries(fact: DataFrame, excluded_orders: Collection[str] = ()) -> DataFrame:
    """Return delivered items, setting ``is_sale`` for paid orders not in ``excluded_orders``."""
    is_sale = F.col("total_payment_value").isNotNull()
    if excluded_orders:
        is_sale &= ~id_as_string(fact, "order_id").isin(*excluded_orders)
    return fact.filter(is_delivered()).withColumn("is_sale", is_sale)


def seller_location_at_sale(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join each item to its seller's address as of the purchase time, dropping unmatched items."""
    sale_columns = ["order_id", "order_item_id", "seller_id", PURCHASED_AT, "price"]
    joined_df = point_in_time_join(
        fact.select(*sale_columns), snapshot, "seller_id", PURCHASED_AT
    )
    return joined_df.select(*sale_columns, *ADDRESS_COLUMNS, "valid_from", "valid_to")
