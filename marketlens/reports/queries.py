"""Report entry points that read a directory of raw tables or the daily job's output directory.

With the job's output, reports read the persisted facts and marts, which is much cheaper.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.marketplace import load_marketplace
from marketlens.reports import categories, logistics, reviews, sales, states
from marketlens.staging.models import cast_review_columns

# Sales


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs: orders, customers, revenue, late rate, review score and repeat rate."""
    marketplace = load_marketplace(spark, data_dir)
    purchase_history = marketplace.ready("purchase_history")
    return sales.kpi_overview(
        marketplace.delivery_tallies, marketplace.customers, purchase_history
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all customers and those who ordered more than once."""
    return sales.repeat_purchase_rate(
        load_marketplace(spark, data_dir).purchase_history
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, revenue and review score by month."""
    return sales.monthly_revenue(
        load_marketplace(spark, data_dir).packed.weighted_sales
    )


def monthly_seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active sellers, review score and late deliveries by month."""
    return sales.monthly_seller_activity(
        load_marketplace(spark, data_dir).weighted_sales
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and late rate by month, category and customer state, with all subtotals."""
    marketplace = load_marketplace(spark, data_dir)
    hot_keys = (marketplace.hot_products, marketplace.hot_customers)
    return sales.revenue_cube(
        marketplace.sales, marketplace.dim_products, marketplace.customers, *hot_keys
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and sellers by month and state, for fast dashboards."""
    marketplace = load_marketplace(spark, data_dir)
    return sales.approx_active_customers(marketplace.sales, marketplace.customers)


def installment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment types, installments and their share of payment value by month."""
    marketplace = load_marketplace(spark, data_dir)
    return sales.installment_patterns(
        marketplace.stg_order_payments, marketplace.stg_orders
    )


# Customers


# Sellers


# States


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states on demand, supply, delivery, reviews, seller health and one-time customers."""
    return load_marketplace(spark, data_dir).state_scorecard


def rfm_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM segments by customer state, with the share of at-risk and lost customers."""
    return load_marketplace(spark, data_dir).rfm_by_state


def lifecycle_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, active, at-risk, churned and repeat customers by state."""
    return states.lifecycle_by_state(load_marketplace(spark, data_dir).customer_summary)


def health_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers by state and health tier, with each state's share of underperformers."""
    return states.health_by_state(load_marketplace(spark, data_dir).seller_health)


def state_metric_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise six state metrics to a 0-1 scale for the choropleth map."""
    marketplace = load_marketplace(spark, data_dir).store("purchase_history")
    return states.state_metric_index(
        marketplace.state_scorecard, marketplace.rfm_by_state
    )


def underserved_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by customers per seller and flag the 15 most underserved."""
    marketplace = load_marketplace(spark, data_dir)
    return states.underserved_states(
        marketplace.sales, marketplace.customers, marketplace.current_sellers
    )


def supply_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of freight and delivery time against customers per seller."""
    state_lookup = load_marketplace(spark, data_dir).raw["state_lookup"]
    return states.supply_gap_trend(underserved_states(spark, data_dir), state_lookup)


def first_order_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-order late rate and freight, and the share of one-time customers, by state."""
    marketplace = load_marketplace(spark, data_dir)
    purchase_history = marketplace.ready("purchase_history")
    return states.first_order_churn(
        marketplace.deliveries, marketplace.customers, purchase_history
    )


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well first-order late rate and freight explain churn across states."""
    return states.churn_drivers(first_order_churn(spark, data_dir))


# Categories


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by delivered revenue."""
    return categories.category_revenue(load_marketplace(spark, data_dir).category_sales)


def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate by first-purchase category."""
    return load_marketplace(spark, data_dir).category_repeat_rate


def top_repeat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 first-purchase categories with the highest repeat rate."""
    return categories.top_repeat_categories(category_repeat_rate(spark, data_dir))


def category_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag categories with high revenue and a high repeat rate as targets for retention spend."""
    marketplace = load_marketplace(spark, data_dir)
    revenue = categories.category_totals(marketplace.category_sales)
    return categories.category_opportunity(revenue, marketplace.category_repeat_rate)


def category_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores, sentiment distribution and response time by category."""
    marketplace = load_marketplace(spark, data_dir)
    return categories.category_review_profile(
        marketplace.fact_reviews, marketplace.ordered_items, marketplace.dim_products
    )


def product_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review count, mean score and share of negative reviews by product."""
    marketplace = load_marketplace(spark, data_dir)
    return categories.product_review_scores(
        marketplace.ordered_items, marketplace.stg_order_reviews
    )


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review unigrams and bigrams with their negative-review lift."""
    raw_tables = load_marketplace(spark, data_dir).raw
    return reviews.complaint_terms(cast_review_columns(raw_tables["raw_order_reviews"]))


def freight_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of freight cost on product weight for each category."""
    marketplace = load_marketplace(spark, data_dir)
    return categories.freight_weight_fit(marketplace.sales, marketplace.dim_products)


def photo_count_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per product by photo count within each category."""
    marketplace = load_marketplace(spark, data_dir)
    return categories.photo_count_effect(marketplace.sales, marketplace.dim_products)


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category pairs that are bought together, for bundling and cross-selling."""
    return categories.category_bundles(load_marketplace(spark, data_dir).category_sales)


# Logistics


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, delivery time and late rate by seller-to-customer distance band."""
    marketplace = load_marketplace(spark, data_dir)
    return logistics.shipping_distance_bands(
        marketplace.sales,
        marketplace.dim_customers,
        marketplace.dim_sellers_history,
        marketplace.hot_customers,
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times for each state-to-state route."""
    marketplace = load_marketplace(spark, data_dir)
    return logistics.approx_delivery_percentiles(
        marketplace.sales, marketplace.current_sellers, marketplace.customers
    )


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each seller's late items to the seller or the carrier."""
    return logistics.late_delivery_causes(
        load_marketplace(spark, data_dir).ordered_items
    )


def seller_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller delivery performance in the 90 days before and after each address change."""
    marketplace = load_marketplace(spark, data_dir)
    return logistics.seller_move_impact(
        marketplace.ordered_items, marketplace.seller_snapshot
    )


def delivery_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate review scores to delivery time and late deliveries, by customer state."""
    marketplace = load_marketplace(spark, data_dir)
    return logistics.delivery_review_correlation(
        marketplace.delivered_orders,
        marketplace.ordered_items,
        marketplace.stg_order_reviews,
    )
