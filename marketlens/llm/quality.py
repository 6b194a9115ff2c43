"""Compression-based quality scoring, using dictionaries built from good and bad examples."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketlens.llm.compression import (
    DictionaryCompressors,
    DictionarySettings,
    collect_excerpts,
    build_raw_dictionary,
    sample_examples,
)
from marketlens.llm.corpus import text_or_empty, with_struct_fields
from marketlens.storage.scratch import materialize

BAD, GOOD = 0, 1
CALIBRATION_FOLDS = 5
COMPRESSION_FEATURES = ("gain", "packed_share")

# Texts up to about this size barely compress with any dictionary.
SHORT_TEXT_BYTES = 100

# Newton's method converges in about ten steps. The ridge penalty keeps the Hessian invertible when
# all gains are equal.
NEWTON_STEPS = 50
RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Bad and good compression dictionaries, and a logistic model mapping gain to probability.

    Short and repetitive texts have low gain with any dictionary, so the logit is adjusted for both:
    by up to ``short_shift`` for short texts, and by ``packed_shift`` times the ratio of compressed
    to original size, which is low for repetitive texts.
    """

    dictionaries: Sequence[bytes]
    level: int
    slope: float
    short_shift: float
    packed_shift: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: DictionarySettings = DictionarySettings(),
) -> QualityModel:
    """Fit a model on a bounded sample of the documents whose ``labels.quality`` is 0 or 1.

    Gain is the number of bytes the good dictionary saves over the bad one, per byte of text. A text
    compresses unrealistically well with a dictionary that contains it, so calibration uses
    out-of-fold gains, from dictionaries built without that text or its duplicates.

    Null labels, other label values and labels with no matching document are ignored. Duplicate rows
    count once per occurrence. With only one class, all scores are close to that label. With no
    labels, all scores are 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(BAD, GOOD)).select(
        "doc_id", "quality"
    )
    labelled = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    examples = materialize(sample_examples(docs, labelled, settings))
    excerpts = collect_excerpts(examples, settings)

    out_of_fold_dicts = [
        _build_dictionaries(
            [e for e in excerpts if e.text_hash % CALIBRATION_FOLDS != fold], settings
        )
        for fold in range(CALIBRATION_FOLDS)
    ]
    fold_id = F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS)
    featurized = with_struct_fields(
        examples,
        _compression_features(out_of_fold_dicts, fold_id, settings.level),
        COMPRESSION_FEATURES,
    )
    grouped = featurized.groupBy(
        *COMPRESSION_FEATURES, _short_text_weight(), "label", "label_rows"
    )
    points = sorted(grouped.count().collect())
    return QualityModel(
        _build_dictionaries(excerpts, settings),
        settings.level,
        *_fit_platt_scaling(points)
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is good quality.

    Also adds ``gain`` and ``packed_share``, the ratio of compressed to original size with the
    better dictionary. Null and empty texts have zero gain and do not compress, so they get the
    score learned for the shortest texts.
    """
    features = _compression_features([model.dictionaries], F.lit(0), model.level)
    shift = (
        _short_text_weight() * model.short_shift
        + F.col("packed_share") * model.packed_shift
    )
    logit = F.col("gain") * model.slope + shift + model.intercept
    return with_struct_fields(docs, features, COMPRESSION_FEATURES).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )


def _build_dictionaries(
    excerpts: Sequence[Row], settings: DictionarySettings
) -> list[bytes]:
    return [
        build_raw_dictionary(
            (row.excerpt.encode() for row in excerpts if row.label == label), settings
        )
        for label in (BAD, GOOD)
    ]


def _short_text_weight() -> Column:
    return SHORT_TEXT_BYTES / (F.octet_length(text_or_empty()) + SHORT_TEXT_BYTES)


def _compression_features(
    dictionary_pairs: Sequence[Sequence[bytes]], pair_index: Column, level: int
) -> Column:
    """Compute ``COMPRESSION_FEATURES`` for ``text`` using the dictionary pair at ``pair_index``."""

    @F.arrow_udf("gain double, packed_share double")
    def compute_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressor_pairs = [
            DictionaryCompressors(pair, level) for pair in dictionary_pairs
        ]
        for texts, pair_indices in batches:
            gains, ratios = np.zeros((2, len(texts)))
            for i, compressors in enumerate(compressor_pairs):
                row_indices = np.flatnonzero(pair_indices.to_numpy() == i)
                selected_texts = texts.take(row_indices).to_pylist()
                sizes = compressors.sizes(selected_texts)
                lengths = np.array([*map(len, selected_texts)])
                gains[row_indices] = (sizes[:, BAD] - sizes[:, GOOD]) / (
                    lengths + SHORT_TEXT_BYTES
                )
                ratios[row_indices] = (sizes.min(axis=1) + SHORT_TEXT_BYTES) / (
                    lengths + SHORT_TEXT_BYTES
                )
            yield pa.StructArray.from_arrays([gains, ratios], COMPRESSION_FEATURES)

    return compute_features(text_or_empty().cast("binary"), pair_index)


def _fit_platt_scaling(points: Sequence[Row]) -> list[float]:
    """Fit Platt scaling, reweighting each class to its proportion of all labelled rows."""
    if not points:
        return [0.0] * 4
    gain, ratio, short_text_weight, label, label_rows, count = map(
        np.array, zip(*points, strict=True)
    )
    sample_counts = np.bincount(label, count, minlength=2)
    weight = count * label_rows / sample_counts[label]
    # Label smoothing keeps the slope finite when gain perfectly separates the classes.
    target = np.where(
        label == GOOD, 1 - 1 / (sample_counts[GOOD] + 2), 1 / (sample_counts[BAD] + 2)
    )
    features = np.column_stack([gain, short_text_weight, ratio, np.ones(len(gain))])

    def loss(coefs: np.ndarray) -> float:
        logit = features @ coefs
        return weight @ (np.logaddexp(0, logit) - target * logit)

    coefs, ridge = np.zeros(features.shape[1]), RIDGE_PENALTY * np.eye(
        features.shape[1]
    )
    for _ in range(NEWTON_STEPS):
        prob = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * weight * prob * (1 - prob)) @ features + ridge
        step = np.linalg.solve(hessian, features.T @ (weight * (prob - target)))
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return coefs.tolist()
