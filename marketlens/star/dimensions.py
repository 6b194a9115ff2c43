"""The customer, product and seller dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.rows import get_min_row_per_key
from marketlens.staging.models import PRODUCT_SIZE_COLUMNS
from marketlens.star.columns import ADDRESS_COLUMNS


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the mean latitude and longitude of the staged points in each zip code."""
    return (
        geolocation.filter(F.col("zip_code").isNotNull())
        .groupBy("zip_code")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )


def with_coordinates(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each row's zip code, or nulls if unmatched."""
    # Safe to broadcast: five-digit zip codes cap the centroids at about 100,000 rows at any scale.
    joined_df = df.join(F.broadcast(centroids), "zip_code", "left")
    return joined_df.select(*df.columns, "latitude", "longitude")


def dim_customers(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per staged customer row, with coordinates."""
    return with_coordinates(customers, centroids)


def dim_products(products: DataFrame) -> DataFrame:
    """Select the category, photo count, weight and size of each staged product row."""
    return products.select(
        "product_id",
        "product_category_name_english",
        "product_photos_qty",
        "product_weight_g",
        *PRODUCT_SIZE_COLUMNS,
    )


def get_categorised_products(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``product_id``, ``category`` and ``extra_columns`` for products with a category."""
    category = F.col("product_category_name_english")
    return products.filter(category.isNotNull()).select(
        "product_id", category.alias("category"), *extra_columns
    )


def current_sellers(sellers: DataFrame) -> DataFrame:
    """Deduplicate staged sellers to one address each, matching the open version in the history."""
    return get_min_row_per_key(
        sellers.filter(F.col("seller_id").isNotNull()), ["seller_id"], ADDRESS_COLUMNS
    )


def get_current_versions(snapshot: DataFrame) -> DataFrame:
    """Return the seller ID and address of each open version in the seller history."""
    return snapshot.filter(F.col("valid_to").isNull()).select(
        "seller_id", *ADDRESS_COLUMNS
    )


def dim_sellers(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per current seller, with coordinates."""
    return with_coordinates(sellers, centroids)


def dim_sellers_history(snapshot: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build the SCD Type 2 seller dimension: one row per address version, with its coordinates."""
    return with_coordinates(snapshot, centroids).select(
        "scd_id",
        "seller_id",
        *ADDRESS_COLUMNS,
        "latitude",
        "longitude",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_active"),
    )
