"""Corpus table reader and column helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.session import apply_defaults
from marketlens.storage.scratch import materialize
from marketlens.storage.warehouse import table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``pages``, from ``folder``."""
    return apply_defaults(spark).read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2**52


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as the columns ``names``, evaluating the struct once per row."""
    apply_defaults(df.sparkSession)
    return df.drop(*names).select("*", F.inline(F.array(struct_col)).alias(*names))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``. Small id sets are broadcast to avoid shuffling text."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id"))).alias("unwanted")
    return docs.alias("docs").join(
        ids, F.col("docs.doc_id") == F.col("unwanted.doc_id"), "anti"
    )
