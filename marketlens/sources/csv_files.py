"""Read and write RFC 4180 CSV, preserving every character of each value."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.raw import load_extracts
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.storage.warehouse import Warehouse

# By default Spark escapes with a backslash, drops NUL from quoted values and trims on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV files with a header, overwriting the entire output directory."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(output_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema. Empty strings are read as null.

    A header mismatch or malformed value fails the job instead of producing nulls. Multiline files
    are not splittable and are each read by one task, so supply a large table as a directory of
    files, or disable ``multi_line`` if no values contain line breaks.
    """
    read_options = {"multiLine": multi_line, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **read_options).csv(path)


def ingest_csv(
    csv_dir: str,
    warehouse: Warehouse,
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    extracted_at: datetime | None = None,
    splittable: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load ``<table>.csv`` (a file or directory) into a raw table for each entry in ``schemas``.

    Tables in ``splittable`` must have no line breaks inside values, which allows multiple tasks to
    read one file in parallel.
    """

    def read_table(name: str) -> DataFrame:
        path = f"{csv_dir}/{name}.csv"
        return read_csv(
            warehouse.spark, path, schemas[name], multi_line=name not in splittable
        )

    return load_extracts(warehouse, schemas, read_table, extracted_at)
