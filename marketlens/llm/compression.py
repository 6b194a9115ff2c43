"""Zstandard dictionaries as text models: a smaller compressed size indicates a better fit."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty, deterministic_uniform
from marketlens.storage.scratch import materialize

# Compress texts in independent blocks. Otherwise back-references within a long text would outweigh
# the dictionary, and the size differences between dictionaries would shrink with text length.
BLOCK_BYTES = 2048


@dataclass(frozen=True)
class DictionarySettings:
    """Limits on the training data. Prediction always uses the full text.

    About ``sample_rows`` labelled rows are sampled per label, capped at twice that on average. Each
    contributes an excerpt of ``excerpt_chars`` from a random offset, so that one long text cannot
    fill a dictionary of ``dictionary_bytes``. Exceeding ``max_labels`` labels raises an error.
    """

    sample_rows: int = 3000
    excerpt_chars: int = 1024
    dictionary_bytes: int = 2**20
    max_labels: int = 128
    level: int = 5


def sample_examples(
    docs: DataFrame, labels: DataFrame, settings: DictionarySettings
) -> DataFrame:
    """Return a deterministic sample of the documents in ``labels``, stratified by label.

    Columns are ``text``, ``label`` and ``label_rows``, the label's row count before sampling.
    Ids are sampled before any text is read, so the corpus is scanned once and never shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = materialize(
        labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    if (num_labels := label_counts.count()) > settings.max_labels:
        raise ValueError(
            f"There are {num_labels} labels, but max_labels is {settings.max_labels}."
        )
    sampled_ids = (
        labels.join(F.broadcast(label_counts), "label")
        .withColumn("rank", deterministic_uniform("doc_id") * F.col("label_rows"))
        .filter(F.col("rank") < settings.sample_rows)
        .orderBy("rank", "label")
        .limit(2 * settings.sample_rows * num_labels)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return examples.select(text_or_empty().alias("text"), "label", "label_rows")


def collect_excerpts(examples: DataFrame, settings: DictionarySettings) -> list[Row]:
    """Collect distinct (``text_hash``, ``label``, ``label_rows``, ``excerpt``) rows, sorted."""
    text_hash = F.xxhash64("text")
    width = settings.excerpt_chars
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - width + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = F.substring("text", start, width).alias("excerpt")
    excerpts = examples.select(
        text_hash.alias("text_hash"), "label", "label_rows", excerpt
    )
    return sorted(excerpts.distinct().collect())


def build_raw_dictionary(
    excerpts: Iterable[bytes], settings: DictionarySettings
) -> bytes:
    """Concatenate excerpts into a raw-content dictionary for the compressor to back-reference."""
    return b"\n".join(excerpts)[: settings.dictionary_bytes]


class DictionaryCompressors:
    """Measures the compressed size of texts under several dictionaries. Create once per task."""

    def __init__(self, dictionaries: Sequence[bytes], level: int) -> None:
        # Use the same compression parameters for every dictionary so that sizes are comparable.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=BLOCK_BYTES,
            dict_size=max(map(len, dictionaries)),
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        self._compressors = []
        for content in dictionaries:
            zstd_dict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=zstd_dict, compression_params=parameters
                )
            )

    def sizes(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return compressed sizes in bytes, with shape (texts, dictionaries); 0 for empty text."""
        sizes = np.zeros((len(texts), len(self._compressors)), np.int64)
        for column, compressor in enumerate(self._compressors):
            sizes[:, column] = [
                sum(
                    len(compressor.compress(text[start : start + BLOCK_BYTES]))
                    for start in range(0, len(text), BLOCK_BYTES)
                )
                for text in texts
            ]
        return sizes
