"""Full-refresh tables that are rebuilt from their inputs on every write."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.concurrency import map_concurrently
from marketlens.functions.ids import ID_SUFFIXES
from marketlens.storage.files import Location
from marketlens.storage.scratch import new_scratch_path


class IncompleteTableError(RuntimeError):
    """Raised when a table was never written or its write did not finish."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, adding a ``_SUCCESS`` marker on completion."""
    # IDs are high-cardinality, and attempting dictionary encoding nearly doubles the write time.
    id_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.endswith(ID_SUFFIXES)
    ]
    options = {f"parquet.enable.dictionary#{name}": False for name in id_columns}
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = True
    # Snappy does not compress hex strings, whereas Zstandard roughly halves their size.
    options["compression"] = "zstd"
    if partition_by:
        df = df.hint("rebalance", partition_by)
    df.write.mode("overwrite").options(**options).parquet(
        path, partitionBy=partition_by
    )


def read_committed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_parquet``, raising an error if it is incomplete."""
    if not Location(spark, path).is_complete():
        raise IncompleteTableError(f"No complete table at {path}")
    return spark.read.parquet(path)


class Warehouse:
    """A directory of versioned Parquet tables, by default a new one in shared scratch storage.

    Each write goes to a new ``<name>/<version>.parquet`` directory and becomes visible only once
    complete, so a failed write leaves the previous version readable. A table with no versions is
    read from an externally written ``<name>.parquet``. Tables in ``pinned_versions`` are read at
    the given version.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        pinned_versions: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = base_dir or new_scratch_path(spark, "warehouse")
        self.pinned = dict(pinned_versions or {})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the table and return the stored table."""
        path = self._place(name, max(self._versions(name), default=0) + 1)
        write_parquet(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self, name: str) -> str:
        """Return the path of the table's current version."""
        version = self._current(name)
        return (
            table_path(self.folder, name)
            if version is None
            else self._place(name, version)
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table, raising ``IncompleteTableError`` if it was never fully written."""
        return read_committed_parquet(self.spark, self.path(name))

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        return map_concurrently(self.spark, names, self.read)

    def as_it_stands(self, names: Collection[str]) -> Warehouse:
        """Return a view of the warehouse with the given tables pinned to their current versions."""
        return Warehouse(
            self.spark, self.folder, {name: self._current(name) for name in names}
        )

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than their table's current version."""
        return [
            self._place(name, version)
            for name in Location(self.spark, self.folder).names()
            for version in self._versions(name)
            if version < (self._newest_complete(name) or 0)
        ]

    def _place(self, name: str, version: int) -> str:
        return table_path(f"{self.folder}/{name}", str(version))

    def _versions(self, name: str) -> list[int]:
        return Location(self.spark, f"{self.folder}/{name}").numbers(".parquet")

    def _newest_complete(self, name: str) -> int | None:
        candidates = (
            [self.pinned[name]] if name in self.pinned else self._versions(name)
        )
        for version in reversed(candidates):
            if Location(self.spark, self._place(name, version)).is_complete():
                return version
        return None

    def _current(self, name: str) -> int | None:
        version = self._newest_complete(name)
        if version is None and self._versions(name):
            raise IncompleteTableError(f"No complete table in {self.folder}/{name}")
        return version
