"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages but
the last return input rows unmodified, including any extra columns. Empty input produces empty
output, and document text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.corpus import is_held_out, read_table
from marketlens.llm.decontamination import decontaminate
from marketlens.llm.language import fit_language_model, filter_identified
from marketlens.llm.mixing import assign_cyclic_weights, mix_sources
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.queries import SHARD_TREE, SOURCE_WEIGHT_CYCLE
from marketlens.llm.sharding import with_shards
from marketlens.storage.scratch import materialize_as_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clear language match."""
    return filter_identified(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with a null ID are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights that cycle through 5, 2 and 1, null source last."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``. Copies of a document get distinct slots in the same shard."""
    return with_shards(docs, SHARD_TREE)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
