"""SCD Type 2 history of seller addresses, the only table that cannot be rebuilt from source."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import surrogate_key
from marketlens.functions.times import utc_literal
from marketlens.operators.history import compute_scd2_changes
from marketlens.operators.rows import stack_tables
from marketlens.sources.raw import get_extraction_times, utc_now
from marketlens.sources.schemas import STRING, TIMESTAMP, columns
from marketlens.staging.models import address_columns
from marketlens.star.columns import ADDRESS_COLUMNS
from marketlens.storage.incremental import IncrementalTable
from marketlens.storage.scratch import materialize

SNAPSHOT_SCHEMA = columns(
    scd_id=STRING,
    seller_id=STRING,
    zip_code=STRING,
    city=STRING,
    state=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
RUN_INTERVAL = timedelta(days=1)

# A commit number encodes its last run time in these units, so it doubles as a high-water mark.
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


class SellerHistory:
    """The persisted seller history. A merge writes only the versions that it opens or closes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = IncrementalTable(spark, path, SNAPSHOT_SCHEMA, ["scd_id"])

    def read(self) -> DataFrame:
        """Return one row per version, with a null ``valid_to`` for open versions."""
        return self._table.read()

    def last_run(self) -> datetime | None:
        """Return the timestamp of the latest merged run, if any."""
        commit = self._table.last_commit()
        return None if commit is None else datetime.min + commit * TIMESTAMP_RESOLUTION

    def changes_by_run(self) -> DataFrame:
        """Count joined, moved, returned and departed sellers per run, and the active total."""
        run_times = [
            utc_literal(datetime.min + commit * TIMESTAMP_RESOLUTION)
            for commit in self._table.commits()
        ]
        run_times_array = F.array(*run_times).cast("array<timestamp_ntz>")
        runs = self._table.spark.range(1).select(
            F.explode(run_times_array).alias("run_at")
        )
        return _count_changes_by_run(self.read(), runs)

    def merge_extracts(self, raw_extracts: DataFrame) -> None:
        """Merge the full extracts newer than the last run, each as of its extraction time."""
        if last_run := self.last_run():
            raw_extracts = raw_extracts.filter(
                F.col("extracted_at") > utc_literal(last_run)
            )
        if new_runs := get_extraction_times(raw_extracts):
            self._commit(
                _versions(_clean_extracts(raw_extracts), new_runs, self.read()),
                new_runs[-1],
            )

    def merge_current(
        self, sellers: DataFrame, run_time: datetime | None = None
    ) -> None:
        """Merge the current staged sellers, with all changes effective at ``run_time``.

        The run is recorded even if no seller has changed, and rerunning it is a no-op. Changes
        at or before the last run raise ``ValueError``. Without ``run_time``, changes take effect
        one day after the last run, and nothing is recorded if there are none.
        """
        last_run = self.last_run()
        effective_time = run_time or _get_next_run_time(last_run)
        extract = sellers.withColumn("extracted_at", utc_literal(effective_time))
        changes = _versions(extract, [effective_time], self.read())
        is_new_run = last_run is None or effective_time > last_run
        if (
            not (run_time and is_new_run)
            and (changes := materialize(changes)).isEmpty()
        ):
            return
        if not is_new_run:
            raise ValueError(
                f"The history runs to {last_run}; cannot change it at {effective_time}."
            )
        self._commit(changes, effective_time)

    def _commit(self, changes: DataFrame, run_time: datetime) -> None:
        self._table.upsert(
            changes, commit=(run_time - datetime.min) // TIMESTAMP_RESOLUTION
        )


def replay_history(raw_extracts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the history from archived extracts, then current sellers, without persisting it."""
    archived_run_times = get_extraction_times(raw_extracts)
    current_run_time = _get_next_run_time(max(archived_run_times, default=None))
    current_extract = sellers.withColumn("extracted_at", utc_literal(current_run_time))
    return _versions(
        _clean_extracts(raw_extracts).unionByName(current_extract),
        [*archived_run_times, current_run_time],
    )


def _count_changes_by_run(history: DataFrame, runs: DataFrame) -> DataFrame:
    seller_id = F.col("seller_id")
    opens = F.col("opens")
    closes = F.col("closes")
    event_projections = [
        {"seller_id": seller_id, "run_at": F.col("valid_from"), "opens": True},
        {"seller_id": seller_id, "run_at": F.col("valid_to"), "opens": False},
    ]
    column_types = {
        "seller_id": "string",
        "run_at": "timestamp_ntz",
        "opens": "boolean",
    }
    events = stack_tables(
        [(history, event_projections), (runs, [{"run_at": F.col("run_at")}])],
        column_types,
    )
    first_seen = F.min("run_at").over(Window.partitionBy(seller_id))
    counts = (
        events.dropna(subset="run_at")
        .groupBy(seller_id, "run_at")
        .agg(F.max(opens).alias("opens"), F.max(~opens).alias("closes"))
        .withColumn("is_first", F.col("run_at") == first_seen)
        .groupBy("run_at")
        .agg(
            F.count_if(opens & F.col("is_first")).alias("joined"),
            F.count_if(opens & closes).alias("moved"),
            F.count_if(opens & ~closes & ~F.col("is_first")).alias("returned"),
            F.count_if(closes & ~opens).alias("departed"),
        )
    )
    net_change = F.col("joined") + F.col("returned") - F.col("departed")
    return counts.withColumn(
        "open_sellers", F.sum(net_change).over(Window.orderBy("run_at"))
    )


def _get_next_run_time(last_run: datetime | None) -> datetime:
    return last_run + RUN_INTERVAL if last_run else utc_now()


def _clean_extracts(raw_extracts: DataFrame) -> DataFrame:
    return raw_extracts.select("seller_id", *address_columns("seller"), "extracted_at")


def _versions(
    extracts: DataFrame, run_times: Sequence[datetime], history: DataFrame | None = None
) -> DataFrame:
    versions = compute_scd2_changes(
        extracts, run_times, "seller_id", ADDRESS_COLUMNS, history
    )
    return versions.select(
        surrogate_key("seller_id", "valid_from").alias("scd_id"), "*"
    )
