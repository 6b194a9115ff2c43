"""Tests for table storage under retries, interrupted writes and late-arriving data."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.raw import read_raw
from marketlens.storage import scratch
from marketlens.storage.files import Location
from marketlens.storage.incremental import IncrementalTable
from marketlens.storage.journal import Journal
from marketlens.storage.warehouse import IncompleteTableError, Warehouse
from tests.comparison import collect_sorted_rows
from tests.tables import make_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path) -> IncrementalTable:
    schema = StructType.fromDDL(SCHEMA)
    keep_condition = F.col("value") >= 0
    return IncrementalTable(
        spark, str(tmp_path), schema, ["key"], keep_condition, compact_after=3
    )


def test_replace_overwrites_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", spark.range(7, 9))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(7,), (8,)]


def test_reading_partially_written_table_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("raw_orders", spark.range(5))
    (tmp_path / "raw_orders" / "1.parquet" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        warehouse.read("raw_orders")
    with pytest.raises(IncompleteTableError):
        read_raw(spark, str(tmp_path), "raw_orders")


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("numbers", spark.range(1))
    snapshot = warehouse.as_it_stands(["numbers"])
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "numbers", spark.range(1).select(F.raise_error("lost").cast("bigint"))
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]

    warehouse.replace("numbers", spark.range(7, 8))
    assert (
        collect_sorted_rows(warehouse.read("numbers")),
        collect_sorted_rows(snapshot.read("numbers")),
    ) == ([(7,)], [(0,)])
    assert warehouse.superseded() == [
        f"{tmp_path}/numbers/{version}.parquet" for version in (1, 2)
    ]
    assert snapshot.superseded() == []


def test_journal_ignores_truncated_record(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    assert journal.last() is None
    journal.append({"day": "Monday"})
    (tmp_path / "2.json").write_text('{"day": "Tue')
    assert journal.last() == {"day": "Monday", "number": 1}
    journal.append({"day": "Wednesday"})
    assert journal.last() == {"day": "Wednesday", "number": 3}


@pytest.mark.parametrize(
    ("resting_rows", "compacted"), [(0, "3.full"), (20_000, "3.merged")]
)
def test_upsert_matches_dict_update_semantics(
    spark, table, tmp_path, resting_rows, compacted
):
    initial_batch = {"a": 1, "b": 2, "z": -1} | {
        f"resting {i}": i for i in range(resting_rows)
    }
    expected = {}
    for commit_id, batch in enumerate(
        [initial_batch, {"a": 3}, {"b": -1, "c": 4}, {}, {"b": 5}, {"a": -1}]
    ):
        table.upsert(make_df(spark, SCHEMA, list(batch.items())), commit_id)
        expected = {
            key: value for key, value in (expected | batch).items() if value >= 0
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())

    assert (tmp_path / compacted).exists()
    keys_df = make_df(spark, "key string", [("a",), ("b",), ("never seen",)])
    assert collect_sorted_rows(table.read_keys(keys_df)) == [("b", 5)]


def test_upsert_skips_duplicate_commit_and_rewrites_incomplete_commit(
    spark, table, tmp_path
):
    def upsert_and_collect(commit_id: int, value: int) -> list[tuple]:
        table.upsert(make_df(spark, SCHEMA, [("a", value)]), commit_id)
        return collect_sorted_rows(table.read())

    assert upsert_and_collect(0, 1) == upsert_and_collect(0, 99) == [("a", 1)]
    assert upsert_and_collect(1, 2) == [("a", 2)]
    (tmp_path / "1.changes" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert upsert_and_collect(1, 3) == [("a", 3)]


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, table):
    for commit_id, value in enumerate([5, 9, 7]):
        table.upsert(
            make_df(spark, SCHEMA, [("a", value)]), commit_id, version=F.col("value")
        )
    assert collect_sorted_rows(table.read()) == [("a", 9)]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
