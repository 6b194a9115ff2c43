"""Tests for ML models: labels against brute-force references, and quality on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.definitions import build_definition_sql
from marketlens.learning import classifier, queries, recommendations, seller_churn
from marketlens.plans.marketplace import Marketplace
from marketlens.star.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tests.comparison import (
    connect_duckdb,
    get_reference_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import DAY, make_df


def get_reference_df(name: str, data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_definition_sql(name)).df()


def analysis_date(data_dir: str) -> datetime:
    return get_reference_rows("analysis_date", data_dir)[0][0]


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    num_positives = labels.sum()
    return (probabilities.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def assert_prediction_quality(
    scored_pdf: pd.DataFrame, label_col: str, min_auc: float, max_bias: float
):
    labels = scored_pdf[label_col].astype(bool)
    assert area_under_roc(labels, scored_pdf.probability) >= min_auc
    assert scored_pdf.probability.mean() == pytest.approx(labels.mean(), rel=max_bias)


def test_saved_model_reproduces_fitted_model_scores(spark, tmp_path):
    signal = F.col("id") % 10 / 5
    examples_df = spark.range(2000).withColumns(
        {
            "signal": F.when(F.col("id") % 50 > 0, signal),
            "kind": F.when(F.col("id") % 3 > 0, "a"),
            "hit": F.pmod(F.hash("id"), F.lit(100)) < 10 + 40 * signal,
            "split": F.when(F.col("id") < 1500, classifier.TRAIN).otherwise(
                classifier.TEST
            ),
        }
    )
    features = classifier.FeatureSpec(numbers=("signal",), labels=("kind",))
    scored_df = classifier.fit_and_score(examples_df, "hit", features, str(tmp_path))

    rescored_df = classifier.score(
        PipelineModel.load(f"{tmp_path}/model"), examples_df, features
    )
    assert collect_sorted_rows(rescored_df, "id", "probability") == collect_sorted_rows(
        scored_df, "id", "probability"
    )
    holdout_pdf = scored_df.where("split = 'test'").toPandas()
    metrics = spark.read.parquet(f"{tmp_path}/test_quality/1.parquet").first()
    auc = area_under_roc(holdout_pdf.hit, holdout_pdf.probability)
    assert metrics.area_under_roc == pytest.approx(auc)
    assert auc > 0.7


def test_classifier_learns_all_6000_values_of_a_categorical_feature(spark):
    examples_df = spark.range(18_000).select(
        (F.col("id") % 6000).alias("kind"), (F.col("id") % 2 == 0).alias("hit")
    )
    features = classifier.FeatureSpec(numbers=(), labels=("kind",))
    scored_df = classifier.score(
        classifier.fit(examples_df, "hit", features), examples_df, features
    )
    assert scored_df.where(
        F.abs(F.col("hit").cast("int") - F.col("probability")) > 0.45
    ).isEmpty()


def test_classifier_learns_and_ranks_small_feature_differences(spark):
    examples_df = spark.range(4000).select(
        (F.col("id") / 1e6).alias("signal"), (F.col("id") >= 2000).alias("hit")
    )
    features = classifier.FeatureSpec(numbers=("signal",))
    scored_df = classifier.score(
        classifier.fit(examples_df, "hit", features), examples_df, features
    )
    assert classifier.evaluate_predictions(scored_df, "hit").first().area_under_roc == 1


@pytest.mark.parametrize(
    ("query", "outcome", "least_rows", "least_area"),
    [
        (queries.repeat_purchase_model, "returned", 50, 0.57),
        (queries.late_delivery_model, "is_late", 50, 0.55),
        (queries.seller_churn_model, "went_inactive", 20, 0.55),
    ],
)
def test_models_reach_minimum_auc_on_sample_data(
    spark, sample_dir, query, outcome, least_rows, least_area
):
    scored_pdf = query(spark, sample_dir).toPandas()
    holdout_pdf = (
        scored_pdf[scored_pdf.split == "test"] if "split" in scored_pdf else scored_pdf
    )
    assert holdout_pdf[outcome].value_counts().min() >= least_rows
    assert (
        area_under_roc(holdout_pdf[outcome].astype(bool), holdout_pdf.probability)
        >= least_area
    )


@pytest.mark.parametrize("orders", [0, 1])
@pytest.mark.parametrize(
    "query",
    [
        queries.repeat_purchase_model,
        queries.late_delivery_model,
        queries.customer_clusters,
    ],
)
def test_models_handle_insufficient_training_data(spark, source, query, orders):
    for i in range(orders):
        source.order(f"o{i}", address=(None, None, None), payments=[])
    predictions = [row[-1] for row in query(spark, source.write()).collect()]
    assert len(predictions) == orders
    assert all(0 <= prediction <= 1 for prediction in predictions)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_clusters_are_compact_and_converged(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    customers_pdf = queries.customer_clusters(spark, data_dir, str(tmp_path)).toPandas()
    spend = customers_pdf.monetary.astype(float).clip(lower=0)
    points = np.column_stack(
        [customers_pdf.recency_days, np.log(customers_pdf.frequency), np.log1p(spend)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    centroids = np.array(
        [
            points[customers_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(6)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers_pdf.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.3 * (points**2).sum()
    centroids_df = spark.read.parquet(
        f"{tmp_path}/models/customer_clusters/centres/1.parquet"
    )
    centroids_pdf = centroids_df.toPandas().pivot(
        index="cluster", columns="feature", values="centre"
    )
    saved_centroids = centroids_pdf[
        ["recency_days", "log_frequency", "log_spend"]
    ].to_numpy()
    assert saved_centroids == pytest.approx(centroids, abs=0.01)


def brute_force_recommendations(
    purchases: list[tuple], audience: list[str], top_k: int
) -> list[tuple]:
    """Return the top-k unpurchased products per customer. ``purchases`` must be in chronological order."""
    products_by_customer = defaultdict(set)
    peer_groups = {}
    first_products = {}
    for customer, _, _, product, category in purchases:
        products_by_customer[customer].add(product)
        first_products.setdefault(customer, product)
        peer_groups.setdefault(customer, [("product", product), ("category", category)])
    peer_counts = Counter(all=len(products_by_customer))
    buyer_counts = Counter()
    for customer, products in products_by_customer.items():
        buyer_counts.update(("all", product) for product in products)
        for group in peer_groups[customer]:
            if len(products) > 1 and group != ("category", None):
                peer_counts[group] += 1
                buyer_counts.update(
                    (group, product)
                    for product in products - {first_products[customer]}
                )

    catalogue = set().union(*products_by_customer.values())
    results = []
    for customer in audience:
        scores = {
            product: max(
                buyer_counts[group, product]
                / (peer_counts[group] + recommendations.PEER_PRIOR_WEIGHT)
                for group in ["all", *peer_groups.get(customer, [])]
            )
            for product in catalogue - products_by_customer.get(customer, set())
        }
        top_products = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
            :top_k
        ]
        results.extend(
            (customer, rank + 1, *item) for rank, item in enumerate(top_products)
        )
    return results


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, large_sample_dir
):
    market = Marketplace.open(spark, large_sample_dir)
    purchases_df = recommendations.build_purchases(
        market.delivered_orders, market.stg_order_items, market.dim_products
    )
    # For half of the customers, train on the first product only and hold out the rest for the model to predict.
    train_rows = []
    first_products = {}
    holdout = set()
    for row in collect_sorted_rows(purchases_df):
        customer, product = row[0], row[3]
        if customer < "8" or first_products.setdefault(customer, product) == product:
            train_rows.append(row)
        else:
            holdout.add((customer, product))

    audience_df = make_df(
        spark,
        f"{CUSTOMER_UNIQUE_ID} string",
        [(customer,) for customer in first_products],
    )
    recommended_df = recommendations.recommend_products(
        make_df(spark, purchases_df.schema.toDDL(), train_rows), audience_df
    )
    buyer_counts = Counter(
        product for _, product in {(row[0], row[3]) for row in train_rows}
    )
    popular_products = [product for product, _ in buyer_counts.most_common(6)]
    baseline = {
        (customer, product)
        for customer, first_product in first_products.items()
        for product in [
            product for product in popular_products if product != first_product
        ][:5]
    }
    assert len(
        holdout
        & set(collect_sorted_rows(recommended_df, CUSTOMER_UNIQUE_ID, "product_id"))
    ) > len(holdout & baseline)


def test_orders_are_deduplicated_before_exploding_over_cutoffs(spark):
    as_of = datetime(2018, 12, 1)
    order_ages = [
        ("a", 5),
        ("a", 5),
        ("a", 6),
        ("a", 40),
        ("b", 90),
        ("c", 0),
        ("d", 91),
        ("d", 31),
    ]
    rows = [("s", order_id, as_of - (90 + age) * DAY) for order_id, age in order_ages]
    fact_df = make_df(
        spark, f"seller_id string, order_id string, {PURCHASED_AT} timestamp_ntz", rows
    )
    examples_df = seller_churn.build_seller_examples(
        fact_df, F.lit(str(as_of)).cast("timestamp_ntz")
    )

    generate_nodes = [
        node
        for node in get_physical_plan(examples_df, "simple").splitlines()
        if "Generate" in node
    ]
    assert generate_nodes and not any("order_id" in node for node in generate_nodes)
    [test_row] = examples_df.where(F.col("split") == classifier.TEST).collect()
    assert (test_row.recent_orders, test_row.went_inactive) == (3, False)
    actual = (test_row.idle, test_row.log_latest_orders, test_row.log_earlier_orders)
    assert actual == pytest.approx((5 / 30, np.log(2), np.log(2)))
