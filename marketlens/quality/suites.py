"""Data-quality suites by layer: 44 raw, 52 staging, 56 star schema and 47 mart rules."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame

from marketlens.domains import ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES, STATES
from marketlens.marts import rfm, sellers
from marketlens.marts.customers import LIFECYCLE_SEGMENTS
from marketlens.quality.rules import (
    Between,
    InSet,
    MeanBetween,
    NotNull,
    Relationship,
    RowCount,
    Rule,
    Suites,
    Unique,
    UniqueCombination,
    not_null_rules,
)
from marketlens.staging.models import stg_order_payments, stg_orders
from marketlens.star.columns import (
    ADDRESS_COLUMNS,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from marketlens.star.facts import SENTIMENTS

RowBounds = Mapping[str, tuple[int | None, int | None]]
NOT_EMPTY = (1, None)


def primary_key_rules(*columns: str) -> list[Rule]:
    """Return rules requiring the columns to be non-null and to uniquely identify a row."""
    unique_rule = (
        Unique(columns[0]) if len(columns) == 1 else UniqueCombination(columns)
    )
    return [*not_null_rules(*columns), unique_rule]


def label(column: str, allowed_values: tuple) -> list[Rule]:
    """Return rules requiring a categorical column to be non-null and in ``allowed_values``."""
    return [NotNull(column), InSet(column, allowed_values)]


def amount_rules(*columns: str) -> list[Rule]:
    """Return rules requiring the columns to be non-null and non-negative."""
    return [
        *not_null_rules(*columns),
        *[Between(column, lowest=0) for column in columns],
    ]


COORDINATE_RULES = (Between("latitude", -90, 90), Between("longitude", -180, 180))
ORDER_DETAIL_RULES = (
    *not_null_rules("customer_id", PURCHASED_AT, ESTIMATED_DELIVERY_AT),
    *label("order_status", ORDER_STATUSES),
)
ITEM_DETAIL_RULES = (
    *not_null_rules("product_id", "seller_id", "shipping_limit_date"),
    *amount_rules("price", "freight_value"),
)
REVIEW_RULES = (
    *primary_key_rules("review_id", "order_id"),
    *label("review_score", REVIEW_SCORES),
    NotNull("review_creation_date"),
)
CUSTOMER_RULES = (
    *primary_key_rules("customer_id"),
    *not_null_rules(CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS),
)
SELLER_RULES = (*primary_key_rules("seller_id"), *not_null_rules(*ADDRESS_COLUMNS))

RAW_VALUE_RULES: Suites = {
    "raw_orders": [*primary_key_rules("order_id"), *ORDER_DETAIL_RULES],
    "raw_order_payments": [
        *not_null_rules("order_id", "payment_value"),
        *label("payment_type", PAYMENT_TYPES),
        Between("payment_value", 0, 15_000, mostly=0.99),
        Between("payment_installments", 0, 24, mostly=0.99),
    ],
    "raw_order_reviews": [
        *not_null_rules("review_id", "order_id"),
        *label("review_score", REVIEW_SCORES),
        MeanBetween("review_score", 3.5, 5),
    ],
    "raw_order_items": [
        *not_null_rules(
            "order_id", "product_id", "seller_id", "price", "freight_value"
        ),
        Between("price", Decimal("0.01"), 7_000, mostly=0.99),
        Between("freight_value", 0, 500, mostly=0.99),
    ],
    "raw_customers": [
        *primary_key_rules("customer_id"),
        NotNull("customer_zip_code_prefix"),
        *label("customer_state", STATES),
    ],
    "raw_sellers": [*primary_key_rules("seller_id"), *label("seller_state", STATES)],
    "raw_products": [
        *primary_key_rules("product_id"),
        Between("product_weight_g", 1, 40_000, mostly=0.95),
    ],
}

STAGING_SUITES: Suites = {
    "stg_customers": CUSTOMER_RULES,
    "stg_sellers": SELLER_RULES,
    "stg_geolocation": [
        *not_null_rules(*ADDRESS_COLUMNS, "latitude", "longitude"),
        *COORDINATE_RULES,
    ],
    "stg_orders": [
        *primary_key_rules("order_id"),
        *ORDER_DETAIL_RULES,
        Relationship("customer_id", "stg_customers"),
    ],
    "stg_order_items": [
        *primary_key_rules("order_id", "order_item_id"),
        *ITEM_DETAIL_RULES,
    ],
    "stg_order_payments": [
        *primary_key_rules("order_id", "payment_sequential"),
        *label("payment_type", PAYMENT_TYPES),
        NotNull("payment_installments"),
        *amount_rules("payment_value"),
    ],
    "stg_order_reviews": REVIEW_RULES,
    "stg_products": primary_key_rules("product_id"),
}

STAR_SUITES: Suites = {
    "dim_customers": [*CUSTOMER_RULES, *COORDINATE_RULES],
    "dim_products": primary_key_rules("product_id"),
    "dim_sellers": [*SELLER_RULES, *COORDINATE_RULES],
    "dim_sellers_history": [
        *primary_key_rules("scd_id"),
        *not_null_rules("seller_id", *ADDRESS_COLUMNS, "valid_from", "is_active"),
        *COORDINATE_RULES,
    ],
    "fact_orders": [
        *primary_key_rules("order_item_sk"),
        *not_null_rules("order_id", "order_item_id"),
        *ORDER_DETAIL_RULES,
        *ITEM_DETAIL_RULES,
        *label("is_late", (True, False)),
        Relationship("customer_id", "dim_customers"),
        Relationship("product_id", "dim_products"),
        Relationship("seller_id", "dim_sellers"),
    ],
    "fact_reviews": [*REVIEW_RULES, *label("sentiment", SENTIMENTS)],
}

MART_SUITES: Suites = {
    "customer_summary": [
        *primary_key_rules(CUSTOMER_UNIQUE_ID),
        *not_null_rules("state", "city", "total_orders"),
        *not_null_rules("first_order_date", "last_order_date", "days_since_last_order"),
        *label("customer_segment", LIFECYCLE_SEGMENTS),
    ],
    "rfm_segments": [
        *primary_key_rules(CUSTOMER_UNIQUE_ID),
        *not_null_rules("cohort_month", "months_since_first_order"),
        *not_null_rules(*rfm.MEASURE_COLUMNS, *rfm.SCORE_COLUMNS, "rfm_score"),
        *label("rfm_segment", rfm.SEGMENTS),
        InSet("campaign_type", rfm.CAMPAIGNS),
    ],
    "cohort_retention": [
        *not_null_rules("cohort_month", "months_since_first", "order_month"),
        *not_null_rules("cohort_size", "customers_retained", "retention_rate_pct"),
    ],
    "seller_health": [
        *primary_key_rules("seller_id"),
        *not_null_rules("state", "city"),
        *not_null_rules(
            "total_orders", "delivered_orders", "cancelled_orders", "late_orders"
        ),
        *not_null_rules("avg_review_score", "health_score", "score_delta"),
        Between("health_score", 0, 100),
        *label("health_tier", sellers.TIERS),
        *label("trend_status", sellers.TRENDS),
        InSet("intervention_reason", sellers.INTERVENTION_REASONS),
    ],
}


def build_raw_suites(row_bounds: RowBounds | None = None) -> Suites:
    """Build the raw quality gate suites. Tables not in ``row_bounds`` need at least one row."""
    bounds = row_bounds or {}
    if unknown_tables := bounds.keys() - RAW_VALUE_RULES.keys():
        raise ValueError(
            f"The raw gate does not check {', '.join(sorted(unknown_tables))}."
        )
    return {
        name: [RowCount(*bounds.get(name, NOT_EMPTY)), *rules]
        for name, rules in RAW_VALUE_RULES.items()
    }


def prepare_for_validation(
    table_name: str, raw_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Prepare a raw table for the quality gate, keeping all rows and ``passthrough_columns``."""
    # These two staging models keep every row and cast unparseable text to nulls the rules detect.
    staging_model = {
        "raw_orders": stg_orders,
        "raw_order_payments": stg_order_payments,
    }.get(table_name)
    return staging_model(raw_df, *passthrough_columns) if staging_model else raw_df
