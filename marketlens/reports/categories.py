"""Sales, repeat purchase and review reports by product and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.rounding import (
    MONEY_TYPE,
    mean,
    percent,
    percent_where,
    ratio,
    sum_money,
    round_to_currency_units,
)
from marketlens.functions.statistics import correlation, intercept, slope
from marketlens.functions.text import title_case
from marketlens.functions.times import hours_between
from marketlens.operators.joins import join_summary
from marketlens.operators.ranking import exact_medians, with_row_number
from marketlens.reports.sales import get_first_purchases
from marketlens.reports.summaries import window_aggregate, global_row_number
from marketlens.star.columns import PURCHASED_AT
from marketlens.star.dimensions import get_categorised_products
from marketlens.star.facts import NEUTRAL_SCORE, SENTIMENTS, is_valid_review
from marketlens.storage.scratch import materialize

# Categories with fewer first-purchase customers than this are excluded from repeat rates.
MIN_COHORT_SIZE = 50


def category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join sales to categorised products, returning one row per sale and matching product row."""
    return sales.join(get_categorised_products(products), "product_id").select(
        "order_id", "order_item_id", "customer_id", PURCHASED_AT, "category", "price"
    )


def category_totals(categorised_sales: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by category. An order counts in each of its categories."""
    return categorised_sales.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        round_to_currency_units(F.sum("price")).alias("total_revenue"),
    )


def category_revenue(categorised_sales: DataFrame) -> DataFrame:
    """Rank categories by revenue. Categories are free text, so their cardinality is unbounded."""
    ranked = with_row_number(
        category_totals(categorised_sales),
        [F.desc_nulls_last("total_revenue"), "category"],
    )
    return ranked.select(
        "category", F.col("position").cast("int"), "order_count", "total_revenue"
    )


def category_repeat_rate(
    deliveries: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    purchase_history: DataFrame | None = None,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Compute repeat purchase rates by the category of each customer's first categorised sale."""
    category_lookup = (
        get_categorised_products(products)
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )
    items = join_summary(deliveries, category_lookup, "product_id", "left")
    items = items.withColumn(
        "is_sale", F.col("is_sale") & F.col("category").isNotNull()
    )
    is_repeat_customer = F.col("total_orders") > 1
    cohorts = (
        get_first_purchases(items, customers, purchase_history, ["category"])
        .groupBy("category")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_repeat_customer).alias("returned"),
            percent_where(is_repeat_customer).alias("return_rate_pct"),
        )
        .filter(F.col("cohort_size") >= min_cohort_size)
    )
    overall_rate = (
        window_aggregate(F.sum("returned"))
        * 100
        / window_aggregate(F.sum("cohort_size"))
    )
    return cohorts.withColumn("overall_rate_pct", overall_rate).withColumn(
        "above_average", F.col("return_rate_pct") > F.col("overall_rate_pct")
    )


def top_repeat_categories(repeat_rates: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top categories by repeat rate, with display labels and their unweighted mean."""
    sort_order = [F.desc("return_rate_pct"), "category"]
    return (
        repeat_rates.orderBy(*sort_order)
        .limit(top_n)
        .select(
            "category",
            global_row_number(*sort_order),
            title_case(F.translate("category", "_", " ")).alias("label"),
            "cohort_size",
            "return_rate_pct",
            window_aggregate(F.avg("return_rate_pct")).alias("mean_rate_pct"),
        )
    )


def category_opportunity(revenue: DataFrame, repeat_rates: DataFrame) -> DataFrame:
    """Flag categories with above-median revenue and an above-average repeat rate."""
    category_metrics = revenue.select("category", "order_count", "total_revenue").join(
        repeat_rates.select(
            "category", "cohort_size", "return_rate_pct", "overall_rate_pct"
        ),
        "category",
    )
    has_high_revenue = F.col("total_revenue") > F.col("median_revenue")
    has_high_repeat_rate = F.col("return_rate_pct") > F.col("overall_rate_pct")
    median_revenue = window_aggregate(F.median("total_revenue")).cast(MONEY_TYPE)
    return category_metrics.withColumn("median_revenue", median_revenue).withColumn(
        "is_opportunity",
        F.coalesce(has_high_revenue & has_high_repeat_rate, F.lit(False)),
    )


def category_review_profile(
    reviews: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute review and sentiment counts, mean score and exact median response time by category.

    A review counts once in each category that its order contains.
    """
    order_categories = (
        order_items.join(get_categorised_products(products), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    response_hours = hours_between(
        F.col("review_creation_date"), F.col("review_answer_timestamp")
    )
    review_metrics = reviews.distinct().select(
        "order_id",
        "sentiment",
        "review_score",
        response_hours.alias("hours"),
        F.xxhash64(*reviews.columns).alias("spread"),
    )
    category_reviews = materialize(
        review_metrics.join(order_categories, "order_id").drop("order_id")
    )
    profile = category_reviews.groupBy("category").agg(
        F.count("*").alias("reviews"),
        *[
            F.count_if(F.col("sentiment") == sentiment).alias(sentiment)
            for sentiment in SENTIMENTS
        ],
        mean("review_score", 2).alias("avg_review_score"),
    )
    medians = exact_medians(category_reviews, "category", "hours", spread_by="spread")
    return profile.join(
        medians.toDF("category", "median_response_hours"), "category", "left"
    )


def product_review_scores(order_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate valid, scored reviews by product, counting each once per product in its order."""
    score = F.col("review_score")
    order_products = (
        order_items.filter(F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
    )
    daily_reviews = (
        reviews.filter(score.isNotNull())
        .groupBy("order_id", F.to_date("review_creation_date").alias("day"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(score < NEUTRAL_SCORE).alias("negative"),
            F.sum(score).alias("score_sum"),
        )
    )
    return (
        join_summary(order_products, daily_reviews, "order_id")
        .filter(is_valid_review("day"))
        .groupBy("product_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            ratio(F.sum("score_sum"), F.sum("reviews"), 2).alias("avg_review_score"),
            percent(F.sum("negative"), F.sum("reviews")).alias("negative_pct"),
        )
    )


def freight_weight_fit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a linear regression of freight on weight (kg) per category and report the correlation."""
    product_weights = get_categorised_products(products, "product_weight_g").filter(
        F.col("product_weight_g") > 0
    )
    freight = F.col("freight_value").cast("double")
    weight_kg = F.col("product_weight_g") / 1000
    return (
        sales.filter(F.col("freight_value").isNotNull())
        .join(product_weights, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("items"),
            slope(freight, weight_kg).alias("freight_per_kg"),
            intercept(freight, weight_kg).alias("base_freight"),
            correlation(freight, weight_kg).alias("correlation"),
        )
    )


def photo_count_effect(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales per product by category and photo count, including products with no sales."""
    listings = (
        get_categorised_products(products, "product_photos_qty").dropna().distinct()
    )
    product_sales = sales.groupBy("product_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("revenue")
    )
    total_items = F.coalesce(F.sum("items"), F.lit(0))
    return (
        join_summary(listings, product_sales, "product_id", "left")
        .groupBy("category", F.col("product_photos_qty").alias("photos"))
        .agg(
            F.count("*").alias("products"),
            F.count("items").alias("products_sold"),
            total_items.alias("items"),
            sum_money("revenue").alias("revenue"),
            (total_items / F.count("*")).alias("items_per_product"),
        )
    )


def category_bundles(categorised_sales: DataFrame) -> DataFrame:
    """Compute co-occurrence count, confidence and lift for ordered category pairs bought together.

    Avoids a self-join on items or orders. Each order is reduced to its set of categories (basket),
    identical baskets are aggregated, and only distinct baskets are exploded, so the work per
    basket is bounded by the number of categories rather than by order size.
    """
    baskets = materialize(
        categorised_sales.groupBy("order_id")
        .agg(F.sort_array(F.collect_set("category")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("orders"))
    )
    pair_counts = (
        baskets.withColumn("category", F.explode("basket"))
        .withColumn("other_category", F.explode("basket"))
        .groupBy("category", "other_category")
        .agg(F.sum("orders").alias("orders_both"))
    )
    # Self-pairs are still included, so a category's maximum pair count is its total order count.
    confidence = F.col("orders_both") / window_aggregate(
        F.max("orders_both"), "category"
    )
    total_orders = baskets.agg(F.sum("orders")).scalar()
    support = window_aggregate(F.max("orders_both"), "other_category") / total_orders
    pair_metrics = pair_counts.withColumns(
        {"confidence": confidence, "lift": confidence / support}
    )
    return pair_metrics.filter(F.col("category") != F.col("other_category"))
