"""Helpers for inspecting Spark results and comparing them with DuckDB on the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.definitions import build_definition_sql
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.storage.warehouse import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in RAW_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def get_reference_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the SQL definition called ``name`` in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_definition_sql(name)).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the query's columns, in order, and its rows, in any order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            actual.columns == expected.columns
        ), f"{actual.columns} != {expected.columns}"
        assert_same_rows(collect_sorted_rows(actual), expected.fetchall())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    rows = [tuple(row.asDict(recursive=True).values()) for row in selected.collect()]
    return sorted(rows, key=_sort_key)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict from the unique ``key`` to one column's value, or to a tuple for several."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    )
    for actual_row, expected_row in pairs:
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def to_sortable(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return [to_sortable(value) for value in row]
