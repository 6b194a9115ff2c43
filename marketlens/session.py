"""Spark session setup and the configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle later in the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep one sketch per month and state in memory instead of using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Cap the size of Arrow batches sent to Python workers, regardless of string length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh compiles several hundred stages; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each runtime default that is not already set on the session."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        # With Spark's default, a stream would open 200 state stores on a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_defaults(builder.getOrCreate())
