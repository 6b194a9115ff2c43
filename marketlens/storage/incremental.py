"""Incremental tables that persist state across runs or micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.operators.joins import join_summary
from marketlens.operators.rows import create_empty_df, union_all
from marketlens.storage.files import Location
from marketlens.storage.warehouse import write_parquet

VERSION_COLUMN = "_version"

# A commit directory holds one commit's delta, all deltas since the last snapshot, or a snapshot.
CHANGES, MERGED, FULL = KINDS = ("changes", "merged", "full")

# Compaction rewrites the full snapshot only once the deltas reach this fraction of its size.
COMPACTION_THRESHOLD = 0.25


class IncrementalTable:
    """A keyed merge-on-read Parquet table whose upsert cost scales with the size of the change.

    Each commit adds a numbered directory and modifies no other, so a failed job leaves the previous
    state readable, and a repeated commit is ignored. Every ``compact_after`` commits, the deltas
    are compacted into one directory. Directories superseded by compaction are no longer read, and
    the table's owner may delete them.

    Keys of upserted rows must not be null. A row that fails the ``keep`` predicate is a tombstone
    that deletes its key. If ``partition_by`` names a key column, lookups use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        keep: Column | None = None,
        compact_after: int = 16,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self._location = Location(spark, path)
        self._columns = schema.fieldNames()
        self._stored_schema = StructType(
            [*schema.fields, StructField(VERSION_COLUMN, LongType())]
        )
        self._keys = list(keys)
        self._keep = F.lit(True) if keep is None else keep
        self._compact_after = compact_after
        self._partition_by = partition_by

    def commits(self) -> list[int]:
        """Return the sorted numbers of all completed commits whose directories still exist."""
        dir_names = [
            name for name in self._location.names() if _parse_commit_type(name) in KINDS
        ]
        return sorted(
            {
                _parse_commit_version(name)
                for name in dir_names
                if (self._location / name).is_complete()
            }
        )

    def last_commit(self) -> int | None:
        """Return the number of the latest completed commit, if any."""
        active_dirs = self._live_folders()
        return _parse_commit_version(active_dirs[-1]) if active_dirs else None

    def has_commit(self, commit: int) -> bool:
        """Check whether this commit, or a later one, has completed."""
        last_commit = self.last_commit()
        return last_commit is not None and commit <= last_commit

    def upsert(self, df: DataFrame, commit: int, version: Column | None = None) -> None:
        """Upsert ``df`` by key, unless ``commit`` has already been applied.

        For each key, the row with the highest ``version`` wins regardless of arrival order.
        ``version`` defaults to the commit number. The first commit is not deduplicated.
        """
        if self.has_commit(commit):
            return
        active_dirs = self._live_folders()
        version = F.lit(commit) if version is None else version
        versioned_df = df.select(
            *self._columns, version.cast("bigint").alias(VERSION_COLUMN)
        )
        if not active_dirs:
            self._write(versioned_df.filter(self._keep), commit, FULL)
            return
        self._write(versioned_df, commit, CHANGES)
        if len(active_dirs) >= self._compact_after:
            self._compact(commit)

    def read(self) -> DataFrame:
        """Read the table as of its latest completed commit."""
        return self._current_rows().select(*self._columns)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current row, if any, for each key in ``keys_df``, merging only those keys."""
        stored_df = self._scan(self._live_folders())
        if self._partition_by:
            partition_col = F.col(self._partition_by).cast("string")
            partition_values = [
                value for (value,) in keys_df.select(partition_col).distinct().collect()
            ]
            stored_df = stored_df.filter(partition_col.isin(partition_values))
        candidates_df = stored_df.join(keys_df, self._keys, "left_semi")
        return self._newest(candidates_df).filter(self._keep).select(*self._columns)

    def _compact(self, commit: int) -> None:
        active_dirs = self._live_folders()
        snapshot_size, *delta_sizes = (
            (self._location / name).size() for name in active_dirs
        )
        if sum(delta_sizes) >= snapshot_size * COMPACTION_THRESHOLD:
            self._write(self._current_rows(), commit, FULL)
        else:
            self._write(self._newest(self._scan(active_dirs[1:])), commit, MERGED)

    def _write(self, df: DataFrame, commit: int, commit_type: str) -> None:
        write_parquet(
            df, f"{self._location.path}/{commit}.{commit_type}", self._partition_by
        )

    def _live_folders(self) -> list[str]:
        """List the directories of the latest completed snapshot and subsequent completed deltas."""
        dir_names = [
            name for name in self._location.names() if _parse_commit_type(name) in KINDS
        ]
        dir_names.sort(
            key=lambda name: (
                _parse_commit_version(name),
                KINDS.index(_parse_commit_type(name)),
            ),
            reverse=True,
        )
        active_dirs, allowed_types = [], KINDS
        for name in dir_names:
            if (
                _parse_commit_type(name) in allowed_types
                and (self._location / name).is_complete()
            ):
                active_dirs.insert(0, name)
                allowed_types = {CHANGES: KINDS, MERGED: (FULL,), FULL: ()}[
                    _parse_commit_type(name)
                ]
        return active_dirs

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        if not dir_names:
            return create_empty_df(self.spark, self._stored_schema)
        paths = [f"{self._location.path}/{name}" for name in dir_names]
        reader = self.spark.read.schema(self._stored_schema)
        if self._partition_by:
            # Spark's partition discovery supports only one base path per read.
            return union_all(map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _current_rows(self) -> DataFrame:
        active_dirs = self._live_folders()
        snapshot_df = self._scan(active_dirs[:1])
        if len(active_dirs) < 2:
            return snapshot_df
        deltas_df = self._scan(active_dirs[1:])
        changed_keys = deltas_df.select(*self._keys).distinct()
        unchanged_df = join_summary(snapshot_df, changed_keys, self._keys, "left_anti")
        candidates_df = join_summary(
            snapshot_df, changed_keys, self._keys, "left_semi"
        ).unionByName(deltas_df)
        return unchanged_df.unionByName(self._newest(candidates_df).filter(self._keep))

    def _newest(self, df: DataFrame) -> DataFrame:
        # Wrap the version in a struct so that nulls sort lowest; otherwise max_by skips those rows.
        latest_row = F.max_by(F.struct(*df.columns), F.struct(VERSION_COLUMN)).alias(
            "row"
        )
        return df.groupBy(*self._keys).agg(latest_row).select("row.*")


def _parse_commit_version(dir_name: str) -> int:
    return int(dir_name.partition(".")[0])


def _parse_commit_type(dir_name: str) -> str:
    return dir_name.partition(".")[2]
