"""Directory layout and version tracking for the tables and exports that the jobs write."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from marketlens.star.seller_history import SellerHistory
from marketlens.storage.files import Location
from marketlens.storage.journal import Journal
from marketlens.storage.scratch import new_scratch_path
from marketlens.storage.warehouse import IncompleteTableError, Warehouse


@dataclass(frozen=True)
class Load:
    """The ``raw`` tables of one complete extract. Loads are numbered from 1."""

    number: int
    extracted_at: datetime
    raw: Warehouse


@dataclass(frozen=True)
class Release:
    """The facts and ``marts`` served to readers, and the load they were built from."""

    load: Load
    marts: Warehouse


class OutputStore:
    """A job output directory. Defaults to a new shared scratch directory.

    Tables are overwritten individually, so journals record which versions form a consistent
    snapshot. Readers never see a rejected or interrupted load, or partially built marts.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self.raw = Warehouse(spark, f"{self.folder}/raw")
        self.quarantine = Warehouse(spark, f"{self.folder}/quarantine")
        self.marts = Warehouse(spark, f"{self.folder}/marts")
        self.work = Warehouse(spark, f"{self.folder}/work")
        self.quality = Warehouse(spark, f"{self.folder}/quality")
        self.seller_history = SellerHistory(
            spark, f"{self.folder}/history/seller_snapshot"
        )
        self._loads = Journal(Location(spark, f"{self.folder}/journal/loads"))
        self._releases = Journal(Location(spark, f"{self.folder}/journal/releases"))
        self._builds = Journal(Location(spark, f"{self.folder}/journal/builds"))

    def published(self, name: str) -> str:
        """Return the directory of the named export."""
        return f"{self.folder}/published/{name}"

    def model(self, name: str) -> str:
        """Return the directory of the named trained model."""
        return f"{self.folder}/models/{name}"

    def record_load(self, tables: Collection[str], extracted_at: datetime) -> None:
        """Record the current versions of the raw ``tables`` as one complete extract."""
        versions = self.raw.as_it_stands(tables).pinned
        self._loads.append({"extracted_at": extracted_at.isoformat(), "raw": versions})

    def last_load(self) -> Load:
        """Return the latest complete load, whether or not it has passed validation."""
        return self._load(self._last(self._loads, "load"))

    def record_build(
        self, mart_tables: Collection[str], work_tables: Collection[str]
    ) -> None:
        """Record the current versions of the mart and work tables as built from the latest load."""
        self._builds.append(self._build(mart_tables, work_tables))

    def has_build(
        self, mart_tables: Collection[str], work_tables: Collection[str]
    ) -> bool:
        """Return whether the last build used the latest load and its tables are current and complete."""
        try:
            return (
                self._build(mart_tables, work_tables).items()
                <= (self._builds.last() or {}).items()
            )
        except IncompleteTableError:
            return False

    def release(self, tables: Collection[str]) -> None:
        """Publish the current versions of the mart ``tables`` together with the latest load."""
        mart_versions = self.marts.as_it_stands(tables).pinned
        self._releases.append(
            {"load": self._last(self._loads, "load"), "marts": mart_versions}
        )

    def served(self) -> Release:
        """Return the latest release."""
        record = self._last(self._releases, "accepted load")
        marts = Warehouse(self.spark, self.marts.folder, record["marts"])
        return Release(self._load(record["load"]), marts)

    def superseded(self) -> list[str]:
        """List the directories of table versions that no new reader needs. Deletion is up to the caller."""
        release = self.served()
        warehouses = (
            release.load.raw,
            release.marts,
            self.quarantine,
            self.work,
            self.quality,
        )
        return [folder for warehouse in warehouses for folder in warehouse.superseded()]

    def _last(self, journal: Journal, record_type: str) -> dict:
        if (record := journal.last()) is None:
            raise IncompleteTableError(
                f"There is no complete {record_type} in {self.folder}"
            )
        return record

    def _build(
        self, mart_tables: Collection[str], work_tables: Collection[str]
    ) -> dict:
        return {
            "load": self.last_load().number,
            "marts": self.marts.as_it_stands(mart_tables).pinned,
            "work": self.work.as_it_stands(work_tables).pinned,
        }

    def _load(self, record: dict) -> Load:
        raw = Warehouse(self.spark, self.raw.folder, record["raw"])
        return Load(
            record["number"], datetime.fromisoformat(record["extracted_at"]), raw
        )
