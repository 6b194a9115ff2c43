"""Streaming tables maintained from the order item and payment streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.labels import first_match
from marketlens.functions.rounding import sum_money
from marketlens.functions.times import format_month, month_start
from marketlens.operators.joins import broadcast_if_small
from marketlens.quality.anomalies import is_mismatched, order_balances
from marketlens.sources.schemas import STRING, LONG, columns
from marketlens.staging.models import stg_order_items, stg_order_payments
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.dimensions import get_categorised_products
from marketlens.star.facts import is_delivered
from marketlens.storage.files import Location
from marketlens.storage.lookup import LookupTable
from marketlens.storage.scratch import materialize
from marketlens.streaming.live_table import (
    LiveTable,
    maintain_aggregate,
    maintain_running_totals,
)

REVENUE_KEYS = ("month", "category")
REVENUE_SCHEMA = columns(
    month=STRING,
    category=STRING,
    items=LONG,
    revenue=DecimalType(18, 2),
    freight=DecimalType(18, 2),
)


def category_revenue(
    raw_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sources: Sequence[Location],
    folder: str,
) -> LiveTable:
    """Aggregate item count, revenue and freight of delivered orders by purchase month and category.

    ``orders`` is the staged orders table and ``products`` is the product dimension. Both are static
    and derived from the files at ``sources``. Each micro-batch reads only the lookup buckets that
    contain its join keys, and only the month partitions that it updates.
    """
    delivered = orders.filter(is_delivered() & F.col(PURCHASED_AT).isNotNull())
    order_months = delivered.select(
        "order_id", month_start(PURCHASED_AT).alias("month")
    )
    month_lookup = LookupTable(
        order_months, "order_id", sources, f"{folder}/order_months"
    )
    category_lookup = LookupTable(
        get_categorised_products(products),
        "product_id",
        sources,
        f"{folder}/categories",
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        measures = {
            "items": F.lit(1),
            "revenue": F.col("price"),
            "freight": F.col("freight_value"),
        }
        items = _aggregate_revenue(
            stg_order_items(batch).withColumns(measures), "order_id", "product_id"
        )
        items = broadcast_if_small(materialize(items))
        categories = category_lookup.around(items).join(
            items, "product_id", "left_semi"
        )
        enriched_items = (
            month_lookup.around(items)
            .join(items, "order_id")
            .join(categories, "product_id")
        )
        return _aggregate_revenue(enriched_items, *REVENUE_KEYS).withColumn(
            "month", format_month("month")
        )

    return maintain_running_totals(
        raw_items,
        aggregate_batch,
        REVENUE_SCHEMA,
        REVENUE_KEYS,
        folder,
        partition_by="month",
    )


def unbalanced_orders(
    raw_payments: DataFrame, raw_items: DataFrame, folder: str
) -> LiveTable:
    """Track orders whose running payment total does not match their running item total.

    An order is removed once its totals reconcile and reappears if a later row causes a new
    mismatch, so the streaming state retains both totals for every order seen.
    """
    balances = order_balances(
        stg_order_payments(raw_payments), stg_order_items(raw_items)
    )
    finding = first_match(
        {
            "no_payment": F.col("payment_total").isNull(),
            "no_items": F.col("item_total").isNull(),
            "mismatch": is_mismatched(),
        }
    )
    findings = balances.select(
        "order_id", finding.alias("finding"), "payment_total", "item_total"
    )
    return maintain_aggregate(
        findings, ["order_id"], folder, keep=F.col("finding").isNotNull()
    )


def _aggregate_revenue(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("items").alias("items"),
        sum_money("revenue").alias("revenue"),
        sum_money("freight").alias("freight"),
    )
