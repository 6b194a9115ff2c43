"""Language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.compression import (
    DictionaryCompressors,
    DictionarySettings,
    collect_excerpts,
    build_raw_dictionary,
    sample_examples,
)
from marketlens.llm.corpus import text_or_empty, with_struct_fields

UNDETERMINED_LANGUAGE = "und"
MIN_MARGIN = 0.02
OUTPUT_COLUMNS = ("lang_pred", "score", "rejected")

# Map ASCII digits, punctuation and whitespace to spaces, as they carry little language signal.
LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]
    level: int


def fit_language_model(
    docs: DataFrame, settings: DictionarySettings = DictionarySettings()
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from the ``text`` of a bounded sample of its documents.

    Rows with a null ``doc_id`` or ``lang``, or with no letters, are ignored, and duplicate texts
    count once. An empty table produces a model with no languages.
    """
    examples = sample_examples(
        docs, docs.select("doc_id", F.col("lang").alias("label")), settings
    )
    rows = collect_excerpts(examples, settings)
    excerpts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda row: (-row.label_rows, row.label)):
        if normalized := _normalize_letters(row.excerpt):
            excerpts.setdefault(row.label, []).append(normalized)
    dictionaries = {
        lang: build_raw_dictionary(texts, settings) for lang, texts in excerpts.items()
    }
    return LanguageModel(dictionaries, settings.level)


def with_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    The score is the fraction of bytes the best dictionary saves over the second best, or over an
    empty dictionary if the model has only one language. Scores below ``min_margin`` are rejected.
    Ties resolve to the more frequent language and score 0. If the text is null or has no letters,
    or the model has no languages, the row is labelled ``und``, scores 0 and is rejected.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        num_padding = 2 - len(model.dictionaries)
        compressors = DictionaryCompressors(
            [*model.dictionaries.values(), *[b""] * num_padding], model.level
        )
        for texts in batches:
            sizes = compressors.sizes(
                [_normalize_letters(text) for text in texts.to_pylist()]
            )
            predictions = _predict_languages(
                sizes, list(model.dictionaries), min_margin
            )
            yield pa.StructArray.from_arrays(predictions, OUTPUT_COLUMNS)

    return with_struct_fields(docs, predict(text_or_empty()), OUTPUT_COLUMNS)


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``with_language`` rejects, leaving the rest unchanged."""
    scored = with_language(
        docs.select(F.struct("*").alias("row"), "text"), model, min_margin
    )
    return scored.filter(~F.col("rejected")).select("row.*")


def _normalize_letters(text: str) -> bytes:
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY_TABLE).split(), b""]
    )


def _predict_languages(
    sizes: np.ndarray, languages: Sequence[str], min_margin: float
) -> list[pa.Array]:
    best_index = sizes[:, : max(len(languages), 1)].argmin(axis=1)
    best_size = sizes[np.arange(len(sizes)), best_index]
    second_best_size = np.sort(sizes, axis=1)[:, 1]
    margin = (second_best_size - best_size) / np.maximum(second_best_size, 1)
    is_unknown = (best_size == 0) | (not languages)
    labels = pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
        np.where(is_unknown, len(languages), best_index)
    )
    return [labels, pa.array(margin), pa.array(is_unknown | (margin < min_margin))]
