"""Shared fixtures for the Spark session and the raw data directories."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import build_session
from marketlens.storage.warehouse import Warehouse
from tests.comparison import get_physical_plan
from tests.tables import RawDataBuilder, write_tables

# Enlarge the code cache, since one JVM compiles the generated code for thousands of small jobs.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test in one with daylight saving.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic sample dataset with a few thousand orders."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of a sample with ten times the orders, enough to evaluate models."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every raw table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[Mapping[str, str]], None]) -> None:
    """Lower Spark's size thresholds so that it plans small test tables as if they were large."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write in the test, keyed by table name."""
    plans = {}
    original_replace = Warehouse.replace
    lock = Lock()

    def spy_replace(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
        with lock:
            plans[name] = get_physical_plan(rows)
        return original_replace(warehouse, name, rows)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    return plans


@pytest.fixture
def database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, which needs no port or log file."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def source(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> RawDataBuilder:
    """Return a builder with empty raw tables for the test to populate."""
    return RawDataBuilder(spark, tmp_path_factory.mktemp("source"))
