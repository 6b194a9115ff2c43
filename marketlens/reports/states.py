"""State-level reports: demand and supply, delivery performance and customer retention.

The data is heavily skewed toward one state, so each measure is aggregated to one row per state
before joining or ranking by state. State codes are matched as exact strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import first_match, label_position
from marketlens.functions.rounding import (
    mean,
    mean_money,
    mean_of_rounded,
    money_ratio,
    rounded_quotient,
    percent,
    percent_where,
    ratio,
)
from marketlens.marts.customers import LIFECYCLE_SEGMENTS
from marketlens.marts.rfm import SEGMENTS, needs_winback
from marketlens.marts.sellers import TIERS
from marketlens.operators.joins import join_summary
from marketlens.reports import sales as sales_reports
from marketlens.reports.summaries import (
    fit_linear_regressions,
    window_aggregate,
    global_row_number,
)
from marketlens.star.columns import ADDRESS_COLUMNS, CUSTOMER_UNIQUE_ID

# States with fewer unique customers are excluded because their rates are mostly noise.
MIN_CUSTOMERS = 100

# Absolute slope (churn percentage points per unit) below which a churn driver is labeled weak.
WEAK_SLOPE_THRESHOLD = 0.1

MAP_METRICS = (
    "customers",
    "late_pct",
    "avg_review_score",
    "customer_per_seller",
    "at_risk_pct",
    "avg_health_score",
)


def enrich_states(df: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Add each state's name, center and region after its code. Unknown states default to (0, 0)."""
    return df.join(state_lookup, F.col("state") == F.col("state_code"), "left").select(
        "state",
        F.coalesce("state_name", "state").alias("state_name"),
        F.coalesce("centre_lat", F.lit(0.0)).alias("lat"),
        F.coalesce("centre_lng", F.lit(0.0)).alias("lng"),
        F.col("macro_region").alias("region"),
        *df.drop("state").columns,
    )


def demand_and_supply(
    customers: DataFrame, sellers: DataFrame, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Return unique customers, current sellers and their ratio per state with enough customers."""
    demand = (
        customers.dropna(subset=["state", CUSTOMER_UNIQUE_ID])
        .groupBy("state")
        .agg(F.count_distinct(CUSTOMER_UNIQUE_ID).alias("customers"))
        .filter(F.col("customers") >= min_customers)
    )
    supply = sellers.groupBy("state").agg(F.count("*").alias("sellers"))
    state_counts = demand.join(supply, "state", "left").fillna(0, "sellers")
    customers_per_seller = rounded_quotient(F.col("customers"), F.col("sellers"))
    return state_counts.withColumn("customer_per_seller", customers_per_seller)


def state_scorecard(
    weighted_metrics: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    seller_health: DataFrame,
    history: DataFrame | None,
    state_lookup: DataFrame,
    min_customers: int = MIN_CUSTOMERS,
) -> DataFrame:
    """Return one row per state for the map. ``churn_rate_pct`` is the share of one-time buyers.

    If no purchase ``history`` is given, ``weighted_metrics`` must cover all deliveries.
    """
    required_cols = [
        "is_sale",
        "delivery_days",
        *sales_reports.ADDITIVE_METRICS,
        *ADDRESS_COLUMNS,
    ]
    customer_orders, history = sales_reports.join_customer_history(
        weighted_metrics, customers, history, required_cols
    )
    delivery_metrics = (
        _filter_known_delivery_days(customer_orders.filter("is_sale"))
        .groupBy("state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            ratio(F.sum("days_sum"), F.sum("counted"), 1).alias("avg_delivery_days"),
            money_ratio(F.sum("freight_sum"), F.sum("freighted")).alias("avg_freight"),
            sales_reports.late_pct().alias("late_pct"),
            sales_reports.review_score().alias("avg_review_score"),
        )
    )
    health_metrics = seller_health.groupBy("state").agg(
        mean_of_rounded("health_score", 1).alias("avg_health_score")
    )
    churn_metrics = history.groupBy("state").agg(
        percent_where(F.col("total_orders") == 1).alias("churn_rate_pct")
    )
    scorecard = demand_and_supply(customers, sellers, min_customers)
    for metrics_df in (delivery_metrics, health_metrics, churn_metrics):
        scorecard = scorecard.join(metrics_df, "state", "left")
    return enrich_states(scorecard.fillna(0, "orders"), state_lookup)


def rfm_by_state(
    segments: DataFrame, addresses: DataFrame, top_n: int = 4
) -> DataFrame:
    """Count customers by state and RFM segment, with each state's at-risk and lost share.

    A customer is counted once per row of ``addresses``. Pass the staged customers to count them
    once per order, as the dashboard does, or their latest locations to count them once.
    """
    customer_states = addresses.filter(F.col("state").isNotNull()).select(
        CUSTOMER_UNIQUE_ID, "state"
    )
    segment_counts = (
        join_summary(
            customer_states,
            segments.select(CUSTOMER_UNIQUE_ID, "rfm_segment"),
            CUSTOMER_UNIQUE_ID,
        )
        .groupBy("state", "rfm_segment")
        .agg(F.count("*").alias("customers"))
    )
    customer_count = F.col("customers")
    state_total = F.col("state_total")
    at_risk_count = window_aggregate(
        F.sum(F.when(needs_winback(), customer_count).otherwise(0)), "state"
    )
    segment_rank_window = Window.partitionBy("state").orderBy(
        label_position(SEGMENTS, "rfm_segment")
    )
    return segment_counts.withColumn(
        "state_total", window_aggregate(F.sum(customer_count), "state")
    ).withColumns(
        {
            "share_pct": rounded_quotient(customer_count * 100, state_total),
            "at_risk_pct": percent(at_risk_count, state_total),
            "shown": F.row_number().over(segment_rank_window) <= top_n,
        }
    )


def lifecycle_by_state(customer_summary: DataFrame) -> DataFrame:
    """Return lifecycle segment counts and the repeat rate, grouped by customers' latest state."""
    segment = F.col("customer_segment")
    is_repeat_customer = F.col("total_orders") > 1
    return (
        customer_summary.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("customers"),
            *[F.count_if(segment == name).alias(name) for name in LIFECYCLE_SEGMENTS],
            F.count_if(is_repeat_customer).alias("repeat_customers"),
            percent_where(is_repeat_customer).alias("repeat_pct"),
        )
    )


def health_by_state(seller_health: DataFrame) -> DataFrame:
    """Count current sellers by state and health tier, with the at-risk or critical share."""
    tier = F.col("health_tier")
    return (
        seller_health.filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            *[F.count_if(tier == name).alias(name) for name in TIERS],
            F.count("*").alias("total_sellers"),
            percent_where(tier.isin("at_risk", "critical")).alias("critical_pct"),
        )
    )


def state_metric_index(scorecard: DataFrame, segments_by_state: DataFrame) -> DataFrame:
    """Min-max scale each map metric to [0, 1] across states, using 0.5 if all values are equal."""
    at_risk_rates = segments_by_state.select("state", "at_risk_pct").distinct()
    metric_cols = [F.col(name).cast("double").alias(name) for name in MAP_METRICS]
    unpivoted = (
        scorecard.join(at_risk_rates, "state", "left")
        .select("state", *metric_cols)
        .unpivot("state", list(MAP_METRICS), "metric", "value")
        .dropna(subset="value")
    )
    min_value = window_aggregate(F.min("value"), "metric")
    max_value = window_aggregate(F.max("value"), "metric")
    scaled = F.try_divide(F.col("value") - min_value, max_value - min_value)
    return unpivoted.withColumn("scaled", F.coalesce(scaled, F.lit(0.5)))


def underserved_states(
    sales: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    min_customers: int = MIN_CUSTOMERS,
    top_n: int = 15,
) -> DataFrame:
    """Rank states by customers per seller, with mean delivery days and freight.

    States without sellers rank last.
    """
    delivery_metrics = (
        _filter_known_delivery_days(sales)
        .join(customers.select("customer_id", "state"), "customer_id")
        .groupBy("state")
        .agg(
            mean("delivery_days", 1).alias("avg_delivery_days"),
            mean_money("freight_value").alias("avg_freight"),
        )
    )
    state_metrics = demand_and_supply(customers, sellers, min_customers).join(
        delivery_metrics, "state", "left"
    )
    rank = global_row_number(F.desc_nulls_last("customer_per_seller"), "state")
    in_top_n = (rank <= top_n).alias(f"in_top_{top_n}")
    return state_metrics.select(
        "state", rank, in_top_n, *state_metrics.drop("state").columns
    )


def supply_gap_trend(underserved: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Regress freight and delivery days on customers per seller, for states in the lookup."""
    y_cols = ("avg_freight", "avg_delivery_days")
    x_col = "customer_per_seller"
    known_states = underserved.join(
        state_lookup, F.col("state") == F.col("state_code"), "left_semi"
    )
    complete_cases = known_states.dropna(subset=[x_col, *y_cols])
    regressions = fit_linear_regressions(
        complete_cases, "measure", {name: (name, x_col) for name in y_cols}
    )
    return regressions.withColumnRenamed("points", "states")


def first_order_churn(
    deliveries: DataFrame,
    customers: DataFrame,
    history: DataFrame | None = None,
    min_customers: int = MIN_CUSTOMERS,
) -> DataFrame:
    """Return the first-purchase late rate, mean freight and one-time buyer share by state.

    State, lateness and freight come from each customer's first purchased item.
    """
    detail_cols = ["state", "is_late", "freight_value"]
    return (
        sales_reports.get_first_purchases(deliveries, customers, history, detail_cols)
        .filter(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("customers"),
            percent_where(F.col("is_late")).alias("late_rate_pct"),
            mean_money("freight_value").alias("avg_freight_first_order"),
            percent_where(F.col("total_orders") == 1).alias("churn_rate_pct"),
        )
        .filter(F.col("customers") >= min_customers)
    )


def churn_drivers(churn_by_state: DataFrame) -> DataFrame:
    """Regress churn on first-order late rate and on freight, and label each slope's strength."""
    driver_cols = ("late_rate_pct", "avg_freight_first_order")
    regression_specs = {name: ("churn_rate_pct", name) for name in driver_cols}
    is_weak = F.abs("slope") < WEAK_SLOPE_THRESHOLD
    return (
        fit_linear_regressions(churn_by_state, "driver", regression_specs)
        .withColumnRenamed("points", "states")
        .withColumn(
            "strength", first_match({"weak/no": is_weak, "meaningful": ~is_weak})
        )
    )


def _filter_known_delivery_days(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("delivery_days").isNotNull())
