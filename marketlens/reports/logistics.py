"""Delivery performance by distance, route and seller relocation, and its effect on reviews."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import great_circle_km, geo_point
from marketlens.functions.labels import first_match
from marketlens.functions.statistics import correlation
from marketlens.functions.times import days_interval
from marketlens.operators.joins import (
    join_summary,
    point_in_time_join,
    skew_safe_left_join,
)
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.facts import is_delivered, is_valid_review
from marketlens.storage.scratch import materialize

PERCENTILES = (50, 90, 99)

# The rank error of an approximate percentile is at most 1/accuracy of the route's item count.
PERCENTILE_ACCURACY = 1000


def shipping_distance_bands(
    sales: DataFrame,
    customers: DataFrame,
    seller_history: DataFrame,
    hot_customer_ids: Collection[str] = (),
) -> DataFrame:
    """Aggregate freight, delivery days and late rate by seller-to-customer distance band (km).

    Coordinates come from the customer dimension and from the seller history dimension as of the
    purchase time. ``hot_customer_ids`` lists join keys that are heavily duplicated in ``customers``.
    """
    origins = seller_history.select(
        "seller_id", "valid_from", "valid_to", geo_point().alias("origin")
    )
    destinations = customers.select("customer_id", geo_point().alias("destination"))
    sales_with_destination = skew_safe_left_join(
        sales, destinations, "customer_id", hot_customer_ids
    )
    shipments = point_in_time_join(
        sales_with_destination, origins, "seller_id", PURCHASED_AT, "left"
    ).withColumn("km", great_circle_km(F.col("origin"), F.col("destination")))
    km = F.col("km")
    bands = {
        "0-100": km < 100,
        "100-500": km < 500,
        "500-1000": km < 1000,
        "1000+": km >= 1000,
    }
    return shipments.groupBy(first_match(bands, "unknown").alias("band")).agg(
        F.count("*").alias("items"),
        (F.sum("freight_value").cast("double") / F.count("freight_value")).alias(
            "avg_freight"
        ),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(_late_pct_indicator()).alias("late_pct"),
    )


def approx_delivery_percentiles(
    sales: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute approximate delivery day percentiles per route (seller state to customer state)."""
    origins = sellers.select("seller_id", F.col("state").alias("seller_state")).dropna()
    destinations = customers.select(
        "customer_id", F.col("state").alias("customer_state")
    ).dropna()
    sales_with_duration = sales.filter(F.col("delivery_days").isNotNull())
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    routes = (
        join_summary(sales_with_duration, origins, "seller_id")
        .join(destinations, "customer_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("items"),
            F.percentile_approx("delivery_days", quantiles, PERCENTILE_ACCURACY).alias(
                "days"
            ),
        )
    )
    percentile_columns = {
        f"p{percentile}_days": F.col("days")[index]
        for index, percentile in enumerate(PERCENTILES)
    }
    return routes.withColumns(percentile_columns).drop("days")


def late_delivery_causes(order_items: DataFrame) -> DataFrame:
    """Count each seller's late items by whether the seller missed the shipping deadline.

    Health scores attribute every late order to its seller. This breakdown tells outreach whether
    to contact the seller or the carrier. Sellers with no late items are excluded.
    """
    is_late = F.col("is_late")
    shipped_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    causes = {
        "seller": shipped_late,
        "carrier": ~shipped_late,
        "unknown": shipped_late.isNull(),
    }
    return (
        order_items.filter(is_delivered() & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("delivered_items"),
            F.count_if(is_late).alias("late_items"),
            *[
                F.count_if(is_late & condition).alias(f"by_{cause}")
                for cause, condition in causes.items()
            ],
        )
        .filter(F.col("late_items") > 0)
    )


def seller_moves(snapshot: DataFrame) -> DataFrame:
    """Return one row per zip code change between contiguous versions of a seller."""
    version_window = Window.partitionBy("seller_id").orderBy("valid_from")
    transitions = snapshot.select(
        "seller_id",
        F.col("valid_from").alias("moved_at"),
        F.lag("zip_code").over(version_window).alias("old_zip_code"),
        F.col("zip_code").alias("new_zip_code"),
        (F.lag("valid_to").over(version_window) == F.col("valid_from")).alias(
            "follows"
        ),
    )
    has_moved = F.col("follows") & (F.col("old_zip_code") != F.col("new_zip_code"))
    return transitions.filter(has_moved).drop("follows")


def seller_move_impact(
    order_items: DataFrame, snapshot: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compare delivered orders, delivery days and late rate before and after each seller move."""
    moves = materialize(seller_moves(snapshot))
    move_keys = ["seller_id", "moved_at"]
    time_since_move = F.col(PURCHASED_AT) - F.col("moved_at")
    delivered_items = order_items.filter(
        is_delivered() & F.col("delivery_days").isNotNull()
    )
    orders = (
        join_summary(delivered_items, moves.select(*move_keys), "seller_id")
        .filter(
            (time_since_move >= -days_interval(period_days))
            & (time_since_move < days_interval(period_days))
        )
        .select(*move_keys, "order_id", PURCHASED_AT, "delivery_days", "is_late")
        .distinct()
    )
    is_before = F.col(PURCHASED_AT) < F.col("moved_at")
    periods = {"before": is_before, "after": ~is_before}
    measures = {
        "orders": (F.count, F.lit(1)),
        "avg_days": (F.avg, F.col("delivery_days")),
        "late_pct": (F.avg, _late_pct_indicator()),
    }
    impact = orders.groupBy(*move_keys).agg(
        *[
            agg_func(F.when(in_period, value)).alias(f"{name}_{period}")
            for name, (agg_func, value) in measures.items()
            for period, in_period in periods.items()
        ]
    )
    return moves.join(impact, move_keys, "left").fillna(
        0, ["orders_before", "orders_after"]
    )


def delivery_review_correlation(
    orders: DataFrame, order_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Correlate valid review scores with delivery days, by customer state.

    Also returns the mean score for late and on-time orders.
    """
    durations = (
        order_items.filter(is_delivered() & F.col("delivery_days").isNotNull())
        .groupBy("order_id")
        .agg(F.max("delivery_days").alias("days"))
    )
    orders_with_duration = orders.filter(F.col("state").isNotNull()).join(
        durations, "order_id"
    )
    score = F.col("review_score")
    is_late = F.col("is_late")
    return (
        join_summary(
            reviews.filter(score.isNotNull()), orders_with_duration, "order_id"
        )
        .filter(is_valid_review())
        .groupBy("state")
        .agg(
            F.count("*").alias("reviews"),
            correlation(score, F.col("days")).alias("correlation"),
            F.avg(F.when(is_late, score)).alias("avg_score_late"),
            F.avg(F.when(~is_late, score)).alias("avg_score_on_time"),
        )
    )


def _late_pct_indicator() -> Column:
    return F.col("is_late").cast("int") * 100
