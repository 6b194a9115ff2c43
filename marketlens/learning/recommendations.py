"""Product recommendations based on the later purchases of a customer's peer groups.

A customer's peer groups are the customers with the same first product and those with the same first
category. A product's score is the share of multi-product peers who went on to buy it, or its share
of all customers if that is higher. There is no cross join between customers or with the catalogue:
products are ranked once per group, and each customer is joined to the top of three rankings only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import ALL_LABEL
from marketlens.operators.joins import join_summary
from marketlens.operators.ranking import with_row_number
from marketlens.operators.rows import replicate_rows, union_all
from marketlens.star.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.storage.scratch import materialize

# Smoothing term added to each peer group's size, so that noise in small groups does not rank first.
PEER_PRIOR_WEIGHT = 200


def build_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the items of delivered ``orders`` that are in the catalogue, with customer and category."""
    catalogue = products.groupBy("product_id").agg(
        F.min("product_category_name_english").alias("category")
    )
    purchases = join_summary(
        items, orders.select("order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT), "order_id"
    )
    return join_summary(purchases, catalogue, "product_id").select(
        CUSTOMER_UNIQUE_ID, PURCHASED_AT, "order_item_id", "product_id", "category"
    )


def recommend_products(
    purchases: DataFrame, audience: DataFrame, top_n: int = 5
) -> DataFrame:
    """Recommend the ``top_n`` products that each customer in ``audience`` has not yet purchased.

    Returns the customer id, ``position``, ``product_id``, ``category``, ``score`` and the
    ``peer_group`` of that score. Customers with no known purchases get the most popular products.
    """
    purchases = materialize(purchases)
    profiles = materialize(_build_customer_profiles(purchases))
    ranking = _rank_products(purchases, profiles)

    # Fetch one extra rank per purchased product, so that top_n remain after those are excluded.
    audience_profiles = audience.select(CUSTOMER_UNIQUE_ID).join(
        profiles, CUSTOMER_UNIQUE_ID, "left"
    )
    rank_limits = audience_profiles.withColumn(
        "position", F.coalesce("products", F.lit(0)) + top_n
    )
    positions = replicate_rows(
        rank_limits.select(CUSTOMER_UNIQUE_ID, "start", "position"), "position"
    )
    peer_products = (
        _assign_peer_groups(positions)
        .drop("start")
        .join(ranking, ["peer_group", "position"])
    )
    audience_purchases = join_summary(
        purchases, audience.select(CUSTOMER_UNIQUE_ID), CUSTOMER_UNIQUE_ID, "left_semi"
    )
    candidates = (
        union_all(
            [peer_products, audience_purchases.withColumn("is_owned", F.lit(True))]
        )
        .groupBy(CUSTOMER_UNIQUE_ID, "product_id", "category")
        .agg(
            F.max(F.struct("score", "peer_group")).alias("best"),
            F.count("is_owned").alias("own"),
        )
        .filter(F.col("own") == 0)
        .select(CUSTOMER_UNIQUE_ID, "product_id", "category", "best.*")
    )
    score_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
        F.desc("score"), "product_id"
    )
    position = F.row_number().over(score_window).alias("position")
    ranked = candidates.select(
        CUSTOMER_UNIQUE_ID, position, "product_id", "category", "score", "peer_group"
    )
    return ranked.filter(F.col("position") <= top_n)


def _build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Return each customer's first item (``start``) and distinct product count (``products``)."""
    earliest = F.min(F.struct(PURCHASED_AT, "order_item_id")).alias("earliest")
    return (
        purchases.groupBy(CUSTOMER_UNIQUE_ID, "product_id", "category")
        .agg(earliest)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(F.struct("earliest", "product_id", "category")).alias("start"),
            F.count("*").alias("products"),
        )
        .withColumn("start", F.col("start").dropFields("earliest"))
    )


def _assign_peer_groups(df: DataFrame) -> DataFrame:
    group_keys = [
        F.concat(F.lit(f"{name}="), f"start.{name}")
        for name in ("product_id", "category")
    ]
    peer_group = F.explode(F.array(*group_keys, F.lit(ALL_LABEL)))
    return df.withColumn("peer_group", peer_group).filter(
        F.col("peer_group").isNotNull()
    )


def _rank_products(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    is_global_group = F.col("peer_group") == ALL_LABEL
    group_sizes = (
        _assign_peer_groups(profiles)
        .filter(is_global_group | (F.col("products") > 1))
        .groupBy("peer_group")
        .agg(F.count("*").alias("peers"))
    )
    customer_products = purchases.select(
        CUSTOMER_UNIQUE_ID, "product_id", "category"
    ).distinct()
    buyer_counts = (
        _assign_peer_groups(
            join_summary(customer_products, profiles, CUSTOMER_UNIQUE_ID)
        )
        .filter(is_global_group | (F.col("product_id") != F.col("start.product_id")))
        .groupBy("peer_group", "product_id", "category")
        .agg(F.count("*").alias("buyers"))
    )
    score = (F.col("buyers") / (F.col("peers") + PEER_PRIOR_WEIGHT)).alias("score")
    scored = join_summary(buyer_counts, group_sizes, "peer_group").select(
        "peer_group", "product_id", "category", score
    )
    return with_row_number(
        scored, [F.desc("score"), "product_id"], within=["peer_group"]
    )
