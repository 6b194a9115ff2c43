"""Helpers to deduplicate, flag and replicate rows without collecting a group in one task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps each column name of an output row to a column expression or literal.
RowSpec = Mapping[str, object]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, it needs no Python workers."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(
    sources: Iterable[tuple[DataFrame, Sequence[RowSpec]]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Expand each source row into one row per row spec and union the results, in one scan per source.

    ``column_types`` defines the output schema. Columns missing from a row spec are null.
    """

    def to_struct(spec: RowSpec) -> Column:
        values = [F.lit(spec.get(name)) for name in column_types]
        return F.struct(*values).cast(
            f"struct<{', '.join(map(' '.join, column_types.items()))}>"
        )

    return union_all(
        df.select(F.inline(F.array(*map(to_struct, specs)))) for df, specs in sources
    )


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append or replace columns, blocking predicate pushdown from inlining their expressions.

    Spark pushes a filter below a projection by inlining an expression at each reference to its
    column. With long expressions, the generated method exceeds the JVM's JIT compilation limit and
    runs many times slower. A filter cannot be pushed below the generator that produces its columns.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the minimum row ordered by ``columns``, nulls first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    min_row = F.min(F.struct(*columns)).alias("smallest")
    return df.groupBy(*keys).agg(min_row).select(*keys, "smallest.*")


def flag_rows(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and matching condition, named in ``label_col``, in one scan."""
    matches_any = reduce(or_, conditions.values())
    labels = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    flagged_df = df.filter(matches_any).select(F.explode(labels).alias(label_col), "*")
    return flagged_df.filter(F.col(label_col).isNotNull())


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing that column with a 1-based copy number.

    Large counts are first split into chunks, which are distributed across all partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_end = F.col(count_col)
    chunk_ends = F.explode(F.sequence(range_end, F.lit(1), F.lit(-chunk)))
    chunks_df = df.filter(range_end > 0).withColumn(count_col, chunk_ends)
    copy_numbers = F.explode(
        F.sequence(F.greatest(range_end - chunk + 1, F.lit(1)), range_end)
    )
    return chunks_df.repartition(num_partitions, *chunks_df.columns).withColumn(
        count_col, copy_numbers
    )
