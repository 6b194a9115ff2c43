"""The eight staging models.

Unparseable values become null; they never drop the row or fail the job. Models that deduplicate
compare all columns after cleaning, so conflicting rows for the same key are all kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.rounding import MONEY_TYPE
from marketlens.functions.text import parse_integer, zip_code
from marketlens.functions.times import parse_utc

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_SIZE_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")


def stg_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers. ``customer_id`` is per order; ``customer_unique_id`` is per person."""
    return raw.select(
        "customer_id", "customer_unique_id", *address_columns("customer")
    ).distinct()


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Return deduplicated sellers with zero-padded zip codes."""
    return raw.select("seller_id", *address_columns("seller")).distinct()


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Return distinct points per zip code. Outliers and invalid coordinates are kept."""
    padded_zip, city, state = address_columns("geolocation")
    latitude = F.col("geolocation_lat").try_cast("double").alias("latitude")
    longitude = F.col("geolocation_lng").try_cast("double").alias("longitude")
    return raw.select(padded_zip, latitude, longitude, city, state).distinct()


def stg_orders(raw: DataFrame, *carried: str) -> DataFrame:
    """Parse the five order timestamps to UTC and pass through any ``carried`` columns."""
    timestamp_cols = [parse_utc(name).alias(name) for name in ORDER_TIMESTAMP_COLUMNS]
    return raw.select(
        "order_id", "customer_id", "order_status", *timestamp_cols, *carried
    )


def has_order_id() -> Column:
    """Return a predicate for valid change feed messages: those whose record has an order ID."""
    return F.col("record.order_id").isNotNull()


def stg_order_changes(feed: DataFrame, *carried: str) -> DataFrame:
    """Stage the order in each valid message, with ``feed_sequence`` and any ``carried`` columns."""
    records = feed.filter(has_order_id()).select("record.*", "feed_sequence", *carried)
    return stg_orders(records, "feed_sequence", *carried)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Return all order items with the shipping deadline as a timestamp and amounts as decimals."""
    return raw.select(
        "order_id",
        _try_cast_column("order_item_id", "bigint"),
        "product_id",
        "seller_id",
        parse_utc("shipping_limit_date").alias("shipping_limit_date"),
        _try_cast_column("price", MONEY_TYPE),
        _try_cast_column("freight_value", MONEY_TYPE),
    )


def stg_order_payments(raw: DataFrame, *carried: str) -> DataFrame:
    """Cast all payments to one schema, whether numeric columns arrive as numbers or strings."""
    return raw.select(
        "order_id",
        _try_cast_column("payment_sequential", "bigint"),
        "payment_type",
        _try_cast_column("payment_installments", "bigint"),
        _try_cast_column("payment_value", MONEY_TYPE),
        *carried,
    )


def cast_review_columns(raw: DataFrame) -> DataFrame:
    """Cast the score and timestamps of every review, leaving the text unchanged."""
    return raw.select(
        "review_id",
        "order_id",
        _try_cast_column("review_score", "bigint"),
        "review_comment_title",
        "review_comment_message",
        parse_utc("review_creation_date").alias("review_creation_date"),
        parse_utc("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def stg_order_reviews(raw: DataFrame, uniform_keys: bool = False) -> DataFrame:
    """Return typed, deduplicated reviews. Neither ``review_id`` nor ``order_id`` is unique.

    Set ``uniform_keys`` when order IDs are not skewed, so that deduplication and a later join with
    the orders can share one shuffle.
    """
    reviews = cast_review_columns(raw)
    return (reviews.repartition("order_id") if uniform_keys else reviews).distinct()


def stg_products(raw: DataFrame, translations: DataFrame) -> DataFrame:
    """Return deduplicated products with the English category, falling back to the original name."""
    category_col = "product_category_name"
    english_category_col = "product_category_name_english"
    return (
        raw.join(
            translations.select(category_col, english_category_col).distinct(),
            category_col,
            "left",
        )
        .select(
            "product_id",
            F.coalesce(english_category_col, category_col).alias(english_category_col),
            parse_integer("product_name_lenght").alias("product_name_length"),
            parse_integer("product_description_lenght").alias(
                "product_description_length"
            ),
            parse_integer("product_photos_qty").alias("product_photos_qty"),
            *[
                _try_cast_column(name, "bigint")
                for name in ("product_weight_g", *PRODUCT_SIZE_COLUMNS)
            ],
        )
        .distinct()
    )


def address_columns(prefix: str) -> list[Column]:
    """Return ``zip_code``, ``city`` and ``state`` from the raw columns starting with ``prefix``."""
    return [
        zip_code(f"{prefix}_zip_code_prefix").alias("zip_code"),
        F.col(f"{prefix}_city").alias("city"),
        F.col(f"{prefix}_state").alias("state"),
    ]


def _try_cast_column(name: str, data_type: str) -> Column:
    return F.col(name).try_cast(data_type).alias(name)
