"""Predict whether a customer will make a repeat purchase, using only first-order features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.domains import PAYMENT_TYPES
from marketlens.functions.labels import first_match
from marketlens.functions.times import days_interval
from marketlens.learning.classifier import TEST, TRAIN, FeatureSpec, fit_and_score
from marketlens.marts.customers import get_first_two_order_times
from marketlens.operators.rows import get_min_row_per_key
from marketlens.star.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.star.dimensions import get_categorised_products
from marketlens.storage.scratch import materialize

# A repeat purchase must fall within RETURN_DAYS. First orders older than TRAIN_DAYS are training data.
RETURN_DAYS, TRAIN_DAYS = 120, 300
OPEN_SPLIT = "open"

FEATURES = FeatureSpec(
    numbers=("log_spend",), labels=("lead_category", "state", "quarter", *PAYMENT_TYPES)
)


def predict_repeat_purchases(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return each customer's ``returned`` label (null if not yet known) and predicted probability."""
    return fit_and_score(examples, "returned", FEATURES, model_dir).select(
        CUSTOMER_UNIQUE_ID,
        F.col("order_id").alias("first_order_id"),
        "split",
        "returned",
        "probability",
    )


def build_first_order_examples(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Build one row per customer in the delivered ``orders``: split, label and first-order features."""
    # The first item reflects the customer's intent and is far more predictive than the add-ons.
    item_sort_key = F.struct(F.isnull("order_item_id"), "order_item_id", "category")
    lead_categories = (
        items.join(get_categorised_products(products), "product_id")
        .groupBy("order_id")
        .agg(F.min(item_sort_key)["category"].alias("lead_category"))
    )
    payment_flags = payments.groupBy("order_id").agg(
        *[
            F.bool_or(F.col("payment_type") == payment_type).alias(payment_type)
            for payment_type in PAYMENT_TYPES
        ]
    )
    age = as_of - F.col(PURCHASED_AT)
    split = first_match(
        {
            TRAIN: age > days_interval(TRAIN_DAYS),
            TEST: age > days_interval(RETURN_DAYS),
        },
        OPEN_SPLIT,
    )
    return (
        _get_first_orders(orders)
        .join(lead_categories, "order_id", "left")
        .join(payment_flags, "order_id", "left")
        .withColumns(
            {
                "split": split,
                "returned": F.when(split != OPEN_SPLIT, F.col("returned")),
                "log_spend": F.log1p(F.greatest("total_payment_value", F.lit(0))),
                "quarter": F.quarter(PURCHASED_AT),
            }
        )
        .select(CUSTOMER_UNIQUE_ID, "order_id", "split", "returned", *FEATURES.columns)
    )


def _get_first_orders(orders: DataFrame) -> DataFrame:
    order_columns = [PURCHASED_AT, "order_id", "total_payment_value", "state"]
    orders = materialize(orders.select(CUSTOMER_UNIQUE_ID, *order_columns))
    is_repeat = F.col("next_order_at") - F.col("first_order_at") <= days_interval(
        RETURN_DAYS
    )
    labels = get_first_two_order_times(orders).select(
        CUSTOMER_UNIQUE_ID, is_repeat.eqNullSafe(True).alias("returned")
    )
    return get_min_row_per_key(orders, [CUSTOMER_UNIQUE_ID], order_columns).join(
        labels, CUSTOMER_UNIQUE_ID
    )
