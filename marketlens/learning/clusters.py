"""Customer segmentation with k-means, for comparison with the rule-based RFM segments."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.concurrency import run_concurrently
from marketlens.marts.rfm import MEASURE_COLUMNS
from marketlens.operators.rows import create_literal_df
from marketlens.star.columns import CUSTOMER_UNIQUE_ID
from marketlens.storage.scratch import materialize
from marketlens.storage.warehouse import Warehouse

# Width of the grid cells used for centroid initialisation, in standard deviations.
CELL_SIZE = 0.1

# A single run can converge to a poor local optimum, so the best of several seeds is kept.
KMEANS_SEEDS = (1, 2, 3)

# Iteration stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 2e-3

CENTROID_SCHEMA = (
    "cluster int, feature string, centre double, feature_mean double, feature_sd double"
)


def cluster_customers(
    segments: DataFrame, model_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Assign each customer a ``cluster`` by standardised recency, log frequency and log spend.

    The centroids are saved to ``model_dir`` with the mean and standard deviation of each feature.
    """
    features = {
        "recency_days": F.col("recency_days").cast("double"),
        "log_frequency": F.log("frequency"),
        "log_spend": F.log1p(F.greatest("monetary", F.lit(0))),
    }
    feature_stats = segments.agg(
        *[_scaling_stats(feature).alias(name) for name, feature in features.items()]
    ).first()
    standardised = [
        (feature - stats.mean) / stats.sd if stats.sd else F.lit(0.0)
        for feature, stats in zip(features.values(), feature_stats, strict=True)
    ]
    points = materialize(segments.select(*standardised).toDF(*features))
    centroids = _refine_centroids(points, _init_centroids(points, num_clusters))
    centroid_rows = [
        (cluster, name, value, *feature_stats[name])
        for cluster, centroid in enumerate(centroids)
        for name, value in zip(features, centroid, strict=True)
    ]
    spark = segments.sparkSession
    Warehouse(spark, model_dir).replace(
        "centres", create_literal_df(spark, centroid_rows, CENTROID_SCHEMA)
    )
    cluster = _nearest_centroid(standardised, centroids).alias("cluster")
    return segments.select(CUSTOMER_UNIQUE_ID, *MEASURE_COLUMNS, "rfm_segment", cluster)


def _scaling_stats(feature: Column) -> Column:
    stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(
        0.0
    )
    return F.struct(F.avg(feature).alias("mean"), stddev.alias("sd"))


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points until the centroids converge."""
    features = [F.col(name) for name in points.columns]
    while True:
        mean_rows = (
            points.groupBy(_nearest_centroid(features, centroids))
            .agg(*map(F.avg, features))
            .collect()
        )
        cluster_means = {cluster: mean for cluster, *mean in mean_rows}
        new_centroids = [
            cluster_means.get(cluster, centroid)
            for cluster, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, centroids, new_centroids)) <= CONVERGENCE_TOLERANCE:
            return new_centroids
        centroids = new_centroids


def _init_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Initialise centroids with weighted k-means on grid cell means, so few full passes are needed."""
    features = [F.col(name) for name in points.columns]
    cells = materialize(
        points.groupBy(*[F.floor(feature / CELL_SIZE) for feature in features])
        .agg(
            array_to_vector(F.array(*[F.avg(feature) for feature in features])).alias(
                "features"
            ),
            F.count("*").alias("persons"),
        )
        .select("features", "persons")
    )
    if len(first_cells := cells.take(num_clusters + 1)) <= num_clusters:
        return sorted(cell.features.toArray().tolist() for cell in first_cells) or [
            [0.0] * len(features)
        ]
    estimators = [
        KMeans(k=num_clusters, weightCol="persons", seed=seed, maxIter=100, tol=5e-3)
        for seed in KMEANS_SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, cells) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = F.array(
        *[
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
