"""Tests for lossless ingestion of raw tables from CSV, a database and nested messages."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.times import parse_utc
from marketlens.sources.csv_files import ingest_csv, read_csv, write_csv
from marketlens.sources.flatten import flatten_records
from marketlens.sources.raw import cast_to_declared_types
from marketlens.staging.queries import stg_order_items
from marketlens.storage.warehouse import Warehouse
from tests.comparison import max_partition_share, collect_sorted_rows
from tests.tables import make_df, money

EXTRACTED_AT = datetime(2018, 10, 17, 18)

# Synthetic strings that commonly break serialization and parsing.
EDGE_CASE_STRINGS = [
    *[
        'a,b "c"',
        '"',
        '""',
        "\\",
        'x\\"',
        "null",
        "NULL",
        "#note",
        " padded ",
        " ",
        "\t",
    ],
    *["one\ntwo", "one\r\ntwo", "one\rtwo", "\r", "\n", "\0", '\0,\0"'],
    *["ação 👍", "\N{ZERO WIDTH NO-BREAK SPACE}mark", "x" * 40_000],
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_df(
        spark, "first string, last string", [(text, text) for text in EDGE_CASE_STRINGS]
    )
    df = df.union(make_df(spark, "first string, last string", [(None, None)] * 2))
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_without_multiline_values_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    input_df = spark.range(5000, numPartitions=1).withColumn("text", F.lit('a "b", c'))
    write_csv(input_df, str(tmp_path))
    result_df = read_csv(spark, str(tmp_path), input_df.schema, multi_line=False)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert max_partition_share(result_df) < 0.2


@pytest.mark.parametrize("content", ["amount,name\n1,2\n", "name,amount\na,many\n"])
def test_ingest_fails_on_mismatched_header_or_malformed_value(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    schemas = {"table": StructType.fromDDL("name string, amount bigint")}
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ingest_csv(str(tmp_path), Warehouse(spark), schemas)


def test_casting_timezone_aware_timestamp_to_string_preserves_instant(spark):
    timestamp_col = (
        F.lit(f"{EXTRACTED_AT}Z").cast("timestamp").alias("shipping_limit_date")
    )
    cast_df = cast_to_declared_types(
        spark.range(1).select(timestamp_col), "raw_order_items"
    )
    assert cast_df.select(parse_utc("shipping_limit_date")).first() == (EXTRACTED_AT,)


def test_flatten_records_stops_at_max_depth(spark):
    schema = "`a.b` int, top struct<list: array<int>, inner: struct<leaf: int>>"
    nested_df = make_df(spark, schema, [(1, ([2], (3,))), (4, None)])

    assert flatten_records(nested_df).columns == ["a.b", "top__list", "top__inner"]
    flat_df = flatten_records(nested_df, max_depth=2)
    assert flat_df.columns == ["a.b", "top__list", "top__inner__leaf"]
    assert collect_sorted_rows(flat_df) == [(1, [2], 3), (4, None, None)]
    assert flatten_records(flat_df).schema == flat_df.schema
