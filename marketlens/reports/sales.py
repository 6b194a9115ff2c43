"""Revenue, order and payment reports: KPIs, monthly trends and their breakdowns.

``deliveries`` holds the delivered items from ``marketlens.star.facts``, and ``sales`` the subset
that qualifies as sales. ``weighted_metrics`` holds review-weighted metrics at item or order grain.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import UNKNOWN_LABEL, coalesce_all_label
from marketlens.functions.rounding import (
    MONEY_TYPE,
    money_ratio,
    percent,
    percent_where,
    ratio,
    sum_money,
    round_to_currency_units,
)
from marketlens.functions.times import format_month, month_start
from marketlens.marts.customers import latest_order_struct
from marketlens.operators.joins import join_summary, skew_safe_left_join
from marketlens.operators.rows import get_min_row_per_key
from marketlens.reports.summaries import window_aggregate
from marketlens.star.columns import ADDRESS_COLUMNS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.star.facts import is_valid_review
from marketlens.storage.scratch import materialize

# HLL sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14

# Weighted sales columns that can be summed at any grain.
ADDITIVE_METRICS = (
    "counted",
    "late",
    "priced",
    "price_sum",
    "freighted",
    "freight_sum",
    "days_sum",
    "scores",
    "score_sum",
)


def weight_by_review_count(
    sales: DataFrame,
    reviews: DataFrame,
    once_per_item: bool = False,
    uniform_keys: bool = False,
) -> DataFrame:
    """Add the ``ADDITIVE_METRICS`` columns to the sales, weighted by review count.

    The dashboard counts an item once per valid review of its order, or once if there is none, so
    two reviews double its revenue. To limit join fan-out, reviews are pre-aggregated by order and
    day, and their count is used as a weight. With ``once_per_item``, all reviews of an order count
    as one, with the latest review date, but every score still contributes to the mean. Set
    ``uniform_keys`` when order IDs are not skewed to shuffle the reviews only once.
    """
    if uniform_keys:
        reviews = reviews.repartition("order_id")
    score = F.col("review_score")
    review_date = F.to_date("review_creation_date")
    review_totals = reviews.groupBy(
        F.col("order_id").alias("reviewed_order"),
        F.lit(None) if once_per_item else review_date,
    ).agg(
        F.max(review_date).alias("reviewed_on"),
        (F.lit(1) if once_per_item else F.count("*")).alias("reviews"),
        F.count(score).alias("scores"),
        F.sum(score).alias("score_sum"),
    )
    join_condition = (F.col("order_id") == F.col("reviewed_order")) & is_valid_review(
        "reviewed_on"
    )
    weight = F.coalesce("reviews", F.lit(1))
    price = F.col("price")
    freight = F.col("freight_value")
    return join_summary(
        sales, review_totals, join_condition, "left", uniform_keys
    ).select(
        *sales.columns,
        weight.alias("counted"),
        (F.col("is_late").cast("int") * weight).alias("late"),
        F.when(price.isNotNull(), weight).alias("priced"),
        (price * weight).cast(MONEY_TYPE).alias("price_sum"),
        F.when(freight.isNotNull(), weight).alias("freighted"),
        (freight * weight).cast(MONEY_TYPE).alias("freight_sum"),
        (F.col("delivery_days") * weight).alias("days_sum"),
        "scores",
        "score_sum",
    )


def aggregate_metrics_by_order(weighted_sales: DataFrame) -> DataFrame:
    """Sum the weighted metrics per order, keeping conflicting versions of an order separate."""
    sum_exprs = [F.sum(name).alias(name) for name in ADDITIVE_METRICS]
    group_keys = ["order_id", "customer_id", PURCHASED_AT, "delivery_days", "is_sale"]
    return weighted_sales.groupBy(*group_keys).agg(*sum_exprs)


def late_pct() -> Column:
    """Return an aggregate expression for the late delivery percentage of weighted metrics."""
    return percent(F.sum("late"), F.sum("counted"))


def review_score() -> Column:
    """Return an aggregate expression for the mean valid review score of weighted metrics."""
    return ratio(F.sum("score_sum"), F.sum("scores"), 2)


def join_customer_history(
    orders: DataFrame,
    customers: DataFrame,
    history: DataFrame | None,
    required_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return delivered ``orders`` joined to customers, and ``total_orders`` per unique customer.

    If no purchase ``history`` is given, the join is materialized once with ``required_cols`` and
    the order counts are derived from it. If the address columns are required, the derived history
    also includes each customer's latest address.
    """
    customer_orders = orders.join(customers, "customer_id")
    if history is not None:
        return customer_orders, history
    key_cols = ["customer_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    address_cols = ADDRESS_COLUMNS if set(ADDRESS_COLUMNS) <= set(required_cols) else ()
    customer_orders = materialize(
        customer_orders.select("order_id", *key_cols, *required_cols)
    )
    unique_orders = get_min_row_per_key(
        customer_orders.dropna(subset=key_cols),
        ["order_id"],
        [*key_cols, *address_cols],
    )
    latest_address = [
        latest_order_struct(address_cols)[name].alias(name) for name in address_cols
    ]
    return customer_orders, unique_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias("total_orders"), *latest_address
    )


def get_first_purchases(
    deliveries: DataFrame,
    customers: DataFrame,
    history: DataFrame | None,
    detail_cols: Sequence[str],
) -> DataFrame:
    """Return the ``detail_cols`` of each unique customer's first sale, with ``total_orders``.

    Ties are broken by order ID, order item ID and then the detail columns. If no purchase
    ``history`` is given, order counts are derived from ``deliveries``.
    """
    dated_deliveries = deliveries.filter(F.col(PURCHASED_AT).isNotNull())
    item_cols = [name for name in detail_cols if name in dated_deliveries.columns]
    orders = get_min_row_per_key(
        dated_deliveries.withColumn("is_no_sale", ~F.col("is_sale")),
        ["order_id", "customer_id"],
        ["is_no_sale", PURCHASED_AT, "order_item_id", *item_cols],
    )
    sort_cols = [PURCHASED_AT, "order_id", "order_item_id", *detail_cols]
    required_cols = ["is_no_sale", "order_item_id", *detail_cols]
    customer_orders, history = join_customer_history(
        orders, customers, history, required_cols
    )
    first_purchases = get_min_row_per_key(
        customer_orders.filter(~F.col("is_no_sale")), [CUSTOMER_UNIQUE_ID], sort_cols
    )
    return first_purchases.select(CUSTOMER_UNIQUE_ID, *detail_cols).join(
        history.select(CUSTOMER_UNIQUE_ID, "total_orders"), CUSTOMER_UNIQUE_ID
    )


def repeat_purchase_rate(history: DataFrame) -> DataFrame:
    """Return one row with the customer count and the count and percentage of repeat customers.

    A repeat customer has more than one delivered order.
    """
    is_repeat_customer = F.col("total_orders") > 1
    return history.agg(
        F.count("*").alias("customers"),
        F.count_if(is_repeat_customer).alias("repeat_customers"),
        percent_where(is_repeat_customer).alias("repeat_pct"),
    )


def kpi_overview(
    weighted_metrics: DataFrame, customers: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return one row of top-level KPIs. ``avg_order_value`` is the mean item price.

    If no purchase ``history`` is given, repeat customers are derived from ``weighted_metrics``. It
    must then cover all deliveries, because unpaid orders also count as repeat purchases.
    """
    required_cols = [
        "is_sale",
        "price_sum",
        "priced",
        "late",
        "counted",
        "scores",
        "score_sum",
    ]
    customer_orders, history = join_customer_history(
        weighted_metrics, customers, history, required_cols
    )
    repeat_pct = repeat_purchase_rate(history).select("repeat_pct").scalar()
    return (
        customer_orders.filter("is_sale")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
            round_to_currency_units(F.sum("price_sum")).alias("total_revenue"),
            money_ratio(F.sum("price_sum"), F.sum("priced")).alias("avg_order_value"),
            late_pct().alias("late_pct"),
            review_score().alias("avg_review_score"),
        )
        .withColumn("repeat_pct", repeat_pct)
    )


def monthly_revenue(weighted_metrics: DataFrame) -> DataFrame:
    """Return the order count, revenue and mean review score for each month with sales."""
    return (
        _with_purchase_month(weighted_metrics)
        .groupBy("month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            round_to_currency_units(F.sum("price_sum")).alias("revenue"),
            review_score().alias("avg_review"),
        )
        .withColumn("month", format_month("month"))
    )


def monthly_seller_activity(weighted_sales: DataFrame) -> DataFrame:
    """Return active sellers, mean review score and late delivery rate for each month with sales."""
    return (
        _with_purchase_month(weighted_sales)
        .groupBy("month")
        .agg(
            F.count_distinct("seller_id").alias("active_sellers"),
            review_score().alias("avg_review_score"),
            late_pct().alias("late_delivery_pct"),
        )
    )


def revenue_cube(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    hot_product_ids: Collection[str] = (),
    hot_customer_ids: Collection[str] = (),
) -> DataFrame:
    """Cube sales by month, category and customer state, with exact distinct order counts.

    Nearly every order belongs to a single month and state. These orders are counted before the
    cube, per category and overall, so only the remaining order IDs are expanded to every grouping
    set. The ``hot_`` arguments list join keys that are heavily duplicated in a dimension table.
    """
    dimensions = ["month", "category", "state"]
    category = F.col("product_category_name_english").alias("category")
    customer_states = customers.select("customer_id", "state")
    enriched_sales = skew_safe_left_join(
        sales, customer_states, "customer_id", hot_customer_ids
    )
    enriched_sales = skew_safe_left_join(
        enriched_sales,
        products.select("product_id", category),
        "product_id",
        hot_product_ids,
    )
    measures = {
        "items": F.lit(1),
        "late_items": F.col("is_late").cast("int"),
        "revenue": F.col("price"),
        "freight": F.col("freight_value"),
    }
    # Aggregate to one row per order and cube cell, which bounds the window partition size.
    order_cells = enriched_sales.withColumn("month", month_start(PURCHASED_AT)).fillna(
        UNKNOWN_LABEL, dimensions
    )
    order_cells = order_cells.groupBy("order_id", *dimensions).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )

    order_window = Window.partitionBy("order_id").orderBy("month", "state")
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_state = F.struct("month", "state")
    has_single_month_state = F.first(month_state).over(unbounded_window) == F.last(
        month_state
    ).over(unbounded_window)
    pre_aggregated = (
        order_cells.withColumns(
            {
                "is_simple": has_single_month_state,
                "is_first": F.row_number().over(order_window) == 1,
            }
        )
        .groupBy(
            *dimensions,
            F.when(~F.col("is_simple"), F.col("order_id")).alias("split_order"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            F.count_if("is_simple").alias("orders_in_category"),
            F.count_if(F.col("is_simple") & F.col("is_first")).alias("whole_orders"),
        )
        .withColumn("month", F.coalesce(format_month("month"), F.lit(UNKNOWN_LABEL)))
    )
    additive_order_count = F.when(F.grouping("category") == 1, F.sum("whole_orders"))
    additive_order_count = additive_order_count.otherwise(F.sum("orders_in_category"))
    cube = pre_aggregated.cube(*dimensions).agg(
        F.sum("items").alias("items"),
        (additive_order_count + F.count_distinct("split_order")).alias("orders"),
        F.sum("late_items").alias("late_items"),
        sum_money("revenue").alias("revenue"),
        sum_money("freight").alias("freight"),
    )
    return cube.withColumns({name: coalesce_all_label(name) for name in dimensions})


def approx_active_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct customers and sellers by month and customer state, with subtotals.

    HLL sketches are built once per month and state, then merged to compute the totals.
    """
    customer_states = customers.filter(F.col("state").isNotNull()).select(
        "customer_id", CUSTOMER_UNIQUE_ID, "state"
    )
    id_cols = {"customers": CUSTOMER_UNIQUE_ID, "sellers": "seller_id"}
    sketches = (
        _with_purchase_month(sales)
        .join(customer_states, "customer_id")
        .groupBy("month", "state")
        .agg(
            F.count("*").alias("items"),
            *[
                F.hll_sketch_agg(id_col, SKETCH_PRECISION).alias(name)
                for name, id_col in id_cols.items()
            ],
        )
        .withColumn("month", format_month("month"))
    )
    cube = sketches.cube("month", "state").agg(
        F.sum("items").alias("items"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in id_cols],
    )
    return cube.withColumns(
        {name: coalesce_all_label(name) for name in ("month", "state")}
    )


def installment_patterns(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate positive payments by purchase month, type and installments, with monthly share."""
    order_months = (
        _with_purchase_month(orders)
        .groupBy("order_id")
        .agg(F.min("month").alias("month"))
    )
    patterns = (
        join_summary(
            payments.filter(F.col("payment_value") > 0), order_months, "order_id"
        )
        .groupBy("month", "payment_type", "payment_installments")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            sum_money("payment_value").alias("total_value"),
        )
    )
    month_total = window_aggregate(F.sum("total_value"), "month")
    return patterns.withColumns(
        {
            "month": format_month("month"),
            "share_pct": percent(F.col("total_value"), month_total, 2),
        }
    )


def _with_purchase_month(df: DataFrame) -> DataFrame:
    dated_df = df.filter(F.col(PURCHASED_AT).isNotNull())
    return dated_df.withColumn("month", month_start(PURCHASED_AT))
