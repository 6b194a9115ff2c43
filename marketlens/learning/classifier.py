"""Logistic regression training, scoring and evaluation shared by the three risk models."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.concurrency import run_concurrently
from marketlens.operators.ranking import with_exclusive_cumsum
from marketlens.operators.rows import create_literal_df, union_all
from marketlens.storage.scratch import materialize
from marketlens.storage.warehouse import Warehouse

TRAIN, TEST = "train", "test"

# The maximum vocabulary size that Spark accepts, so that every category gets a coefficient.
MAX_CATEGORIES = 2**31 - 1

# L2 regularization equivalent to a normal prior with a standard deviation of 0.5. Rare categories
# shrink toward the average, while frequent ones can deviate from it.
PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class FeatureSpec:
    """Feature columns: numeric ``numbers`` at about unit scale, categorical ``labels`` of any type.

    Numeric nulls are imputed as 0, and categorical nulls are treated as a separate category.
    """

    numbers: tuple[str, ...]
    labels: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numbers, *self.labels)


def fit_and_score(
    df: DataFrame, target_col: str, features: FeatureSpec, output_dir: str
) -> DataFrame:
    """Replace the feature columns with the predicted ``probability`` of the boolean ``target_col``.

    The model is trained on rows whose ``split`` is ``train`` and saved to ``output_dir`` along with
    its evaluation metrics on the ``test`` rows.
    """
    df, spark = materialize(df), df.sparkSession
    model = fit(df.filter(F.col("split") == TRAIN), target_col, features)

    def score_and_evaluate() -> DataFrame:
        scored_df = materialize(score(model, df, features).drop(*features.columns))
        metrics_df = evaluate_predictions(
            scored_df.filter(F.col("split") == TEST), target_col
        )
        Warehouse(spark, output_dir).replace("test_quality", metrics_df)
        return scored_df

    writer = model.write().overwrite()
    return run_concurrently(
        spark, score_and_evaluate, lambda: writer.save(f"{output_dir}/model")
    )[0]


def fit(df: DataFrame, target_col: str, features: FeatureSpec) -> PipelineModel:
    """Fit a regularized logistic regression on all rows, with sparse one-hot encoded categories."""
    # Add one null-feature row per class so that the fit is defined even if a class is absent.
    dummy_df = create_literal_df(df.sparkSession, [(0.0,), (1.0,)], "label double")
    labeled_df = df.select(
        F.col(target_col).cast("double").alias("label"), *features.columns
    )
    train_df = _with_model_inputs(union_all([labeled_df, dummy_df]), features)

    input_cols = [f"input_{name}" for name in features.numbers]
    stages = []
    if features.labels:
        input_cols.append("input_indicators")
        stages.append(
            CountVectorizer(
                inputCol="input_labels",
                outputCol=input_cols[-1],
                vocabSize=MAX_CATEGORIES,
            )
        )
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    feature_pipeline = Pipeline(stages=stages).fit(train_df)
    vectors_df = materialize(
        feature_pipeline.transform(train_df).select("label", "features")
    )
    regression = LogisticRegression(
        # Spark adds the penalty to the mean loss, not the total, so divide by the row count.
        regParam=PRIOR_PRECISION / vectors_df.count(),
        standardization=False,
        maxIter=1000,
        probabilityCol="chances",
    )
    return PipelineModel([*feature_pipeline.stages, regression.fit(vectors_df)])


def score(model: PipelineModel, df: DataFrame, features: FeatureSpec) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a fitted or reloaded model."""
    scored_df = model.transform(_with_model_inputs(df, features))
    return scored_df.select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )


def evaluate_predictions(scored_df: DataFrame, target_col: str) -> DataFrame:
    """Return one row: ``examples``, ``observed_rate``, ``mean_probability``, ``area_under_roc``."""
    counts_by_score = scored_df.groupBy(F.col("probability").alias("level")).agg(
        F.count_if(target_col).alias("hits"),
        F.count_if(~F.col(target_col)).alias("misses"),
        F.sum("probability").alias("expected"),
    )
    positives = F.sum("hits")
    negatives = F.sum("misses")
    concordant_pairs = F.sum(
        F.col("hits") * (F.col("total_before") + F.col("misses") / 2)
    )
    return with_exclusive_cumsum(counts_by_score, "misses", ["level"]).agg(
        F.coalesce(positives + negatives, F.lit(0)).alias("examples"),
        F.try_divide(positives, positives + negatives).alias("observed_rate"),
        F.try_divide(F.sum("expected"), positives + negatives).alias(
            "mean_probability"
        ),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )


def _with_model_inputs(df: DataFrame, features: FeatureSpec) -> DataFrame:
    numeric_cols = {
        f"input_{name}": F.coalesce(name, F.lit(0.0)) for name in features.numbers
    }
    category_tokens = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
        for name in features.labels
    ]
    return df.withColumns({**numeric_cols, "input_labels": F.array(*category_tokens)})
