"""Tests for streaming tables under late data, duplicates, restarts and a crash between write and commit."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlens.plans.marketplace import Marketplace
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.streaming import jobs
from marketlens.streaming.live_table import LiveTable
from tests.comparison import collect_sorted_rows
from tests.tables import DAY, RawDataBuilder, make_arrow_table, money

MONDAY = datetime(2018, 10, 1, 23, 30)


class StreamingJobHarness:
    """Manage a job's input and output directories, rebuilding the job for each batch to simulate a restart."""

    def __init__(self, source: RawDataBuilder, base_dir: Path) -> None:
        self._source = source
        self._inbox = base_dir / "inbox"
        self._live = base_dir / "live"
        self._batches = 0
        self._static: str | None = None
        for table_name in RAW_SCHEMAS:
            (self._inbox / table_name).mkdir(parents=True)

    def deliver(
        self, job: jobs.Job, *columns: str, **rows_by_table: list[tuple]
    ) -> list[tuple]:
        """Run the job on new input rows and return the table's sorted rows, optionally limited to `columns`."""
        return collect_sorted_rows(self.catch_up(job, **rows_by_table).read(), *columns)

    def catch_up(self, job: jobs.Job, **rows_by_table: list[tuple]) -> LiveTable:
        self._batches += 1
        for table_name, rows in rows_by_table.items():
            file = self._inbox / table_name / f"{self._batches}.parquet"
            pq.write_table(make_arrow_table(RAW_SCHEMAS[table_name], rows), file)
        self._static = self._static or self._source.write()
        marketplace = Marketplace.open(self._source.spark, self._static)
        table = job(jobs.Feeds(str(self._inbox), marketplace), str(self._live))
        table.catch_up()
        return table

    def crash_before_commit(self) -> None:
        """Delete the last checkpoint commit so Spark replays a batch already written to the table."""
        commits_dir = self._live / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def live(source, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(source, tmp_path)


def make_change_message(
    sequence: int, order_id: str | None, status: str | None, sent_at: datetime = MONDAY
):
    timestamps = (None, None, None, "2018-09-30 00:00:01", "2018-09-30")
    return sequence, sent_at, (order_id, "c", status, *timestamps), None


def make_order_item(order_id: str, price: float | None) -> tuple:
    return order_id, 1, "p1", "s1", None, money(price), money(1)


def test_late_message_does_not_overwrite_newer_update(spark, source, live, tmp_path):
    for order_id in ("changed", "changed", "untouched", "untouched"):
        source.order(order_id, status="created")

    def run_batch(*messages: tuple) -> list[tuple]:
        return live.deliver(
            jobs.order_upsert, "order_id", "order_status", raw_order_feed=messages
        )

    run_batch(
        make_change_message(5, "changed", None),
        make_change_message(6, None, "shipped"),
        (7, MONDAY, None, None),
    )
    live.crash_before_commit()
    rows = run_batch(
        make_change_message(4, "changed", "shipped"),
        make_change_message(1, "new", "approved"),
    )
    assert rows == [
        ("changed", None),
        ("new", "approved"),
        *[("untouched", "created")] * 2,
    ]
    dead_letter_df = spark.read.parquet(f"{tmp_path}/live/unusable")
    assert collect_sorted_rows(dead_letter_df, "feed_sequence") == [(6,), (7,)]


def test_messages_are_deduplicated_regardless_of_lateness(live):
    def run_batch(*messages: tuple) -> list[tuple]:
        return live.deliver(jobs.daily_order_status, raw_order_feed=messages)

    message = make_change_message(1, "a", "delivered")
    run_batch(
        message,
        message,
        make_change_message(9, "a", "shipped", MONDAY + 400 * DAY),
        make_change_message(3, "a", None),
    )
    live.crash_before_commit()
    assert run_batch(message, make_change_message(2, "b", "delivered")) == [
        (date(2018, 10, 1), "delivered", 2, 2, 2),
        (date(2019, 11, 5), "shipped", 1, 1, 9),
    ]


def test_batch_with_incomplete_write_is_counted_on_retry(live, tmp_path):
    def run_batch(*messages: tuple) -> list[tuple]:
        return live.deliver(jobs.daily_order_status, "changes", raw_order_feed=messages)

    run_batch(make_change_message(1, "a", "shipped"))
    run_batch(
        make_change_message(1, "a", "shipped"), make_change_message(2, "b", "shipped")
    )
    live.crash_before_commit()
    (tmp_path / "live" / "table" / "1.changes" / "_SUCCESS").unlink()
    assert run_batch(make_change_message(2, "b", "shipped")) == [(2,)]


def test_file_with_old_modification_time_is_processed(live, tmp_path):
    live.deliver(
        jobs.daily_order_status, raw_order_feed=[make_change_message(2, "a", "shipped")]
    )
    late_file = tmp_path / "inbox" / "raw_order_feed" / "held-up.parquet"
    pq.write_table(
        make_arrow_table(
            RAW_SCHEMAS["raw_order_feed"], [make_change_message(1, "b", "shipped")]
        ),
        late_file,
    )
    os.utime(late_file, (MONDAY.timestamp(), MONDAY.timestamp()))
    assert live.deliver(jobs.daily_order_status, "changes") == [(2,)]


def test_redelivered_extract_does_not_change_history(live):
    def run_batch(*day_offsets: int) -> list[tuple]:
        rows = [
            ("s", 1037, f"city {day // 2}", "SP", MONDAY + day * DAY)
            for day in day_offsets
        ]
        return live.deliver(
            jobs.seller_snapshot, "city", "valid_to", raw_seller_extracts=rows
        )

    run_batch(0, 1)
    live.crash_before_commit()
    assert run_batch(0, 2) == [("city 0", MONDAY + 2 * DAY), ("city 1", None)]


def test_order_is_removed_when_reconciled_and_reinserted_on_mismatch(live):
    def run_batch(**rows_by_table: list[tuple]) -> list[tuple]:
        return live.deliver(jobs.payment_reconciliation, **rows_by_table)

    payment = ("o", 1, "boleto", 1, money(10))
    assert run_batch(raw_order_items=[make_order_item("o", 9)]) == [
        ("o", "no_payment", None, money(10))
    ]
    assert run_batch(raw_order_payments=[payment]) == []
    live.crash_before_commit()
    assert run_batch(raw_order_payments=[payment]) == [
        ("o", "mismatch", money(20), money(10))
    ]


def test_review_is_counted_once_in_each_of_three_sliding_windows(source, live):
    source.order("o", datetime(1970, 3, 2, 15), prices=[1, 2])

    def run_batch(*reviews: tuple[int, str]) -> list[tuple]:
        rows = [
            ("r", "o", score, None, None, created_at, None)
            for score, created_at in reviews
        ]
        return live.deliver(jobs.seller_review_trend, raw_order_reviews=rows)

    run_batch((5, "1970-03-02"), (1, "1970-03-01 23:59:59"))
    live.crash_before_commit()
    assert run_batch((5, "1970-03-01T21:00:00-03:00"), (2, "1970-04-01")) == [
        ("s1", date(1970, 1, 1), 1, 0, 5.0),
        ("s1", date(1970, 1, 31), 2, 1, 3.5),
        ("s1", date(1970, 3, 2), 2, 1, 3.5),
        ("s1", date(1970, 4, 1), 1, 1, 2.0),
    ]


def test_revenue_ignores_replayed_batch_but_counts_duplicate_item(source, live):
    source.product("p1", "home")
    source.order("o", datetime(2018, 3, 1))

    def run_batch(*items: tuple) -> list[tuple]:
        return live.deliver(jobs.category_revenue, raw_order_items=items)

    assert run_batch(make_order_item("unknown", 500)) == []
    run_batch(make_order_item("o", 10))
    live.crash_before_commit()
    assert run_batch(make_order_item("o", 10), make_order_item("o", None)) == [
        ("2018-03", "home", 3, money(20), money(3))
    ]


def list_files_without_order(order_id: str, directory: Path) -> list[Path]:
    files = directory.rglob("part-*.parquet")
    return [
        file
        for file in files
        if order_id not in pq.read_table(file)["order_id"].to_pylist()
    ]


@contextmanager
def unreadable(files: list[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so the test fails if a job reads or rewrites any of them."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"spoiled")
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == b"spoiled"
        file.write_bytes(content)


def test_review_trend_prunes_unrelated_buckets_and_windows(source, live, tmp_path):
    def make_review_rows(order_id: str, created_at: str) -> list[tuple]:
        return [("r", order_id, 5, None, None, created_at, None)]

    for i in range(40):
        source.order(f"o{i}", datetime(2016, 1, 1))
    live.catch_up(
        jobs.seller_review_trend, raw_order_reviews=make_review_rows("o1", "2016-06-01")
    )

    other_bucket_files = list_files_without_order(
        "o2", tmp_path / "live" / "sellers_of_orders"
    )
    other_window_files = list((tmp_path / "live" / "table").rglob("part-*.parquet"))
    assert (len(other_bucket_files), len(other_window_files)) == (7, 3)
    later_reviews = make_review_rows("o2", "2018-06-01")
    with unreadable(other_bucket_files + other_window_files):
        table = live.catch_up(jobs.seller_review_trend, raw_order_reviews=later_reviews)
    assert collect_sorted_rows(table.read(), "reviews") == [(1,)] * 6


def test_category_revenue_prunes_unrelated_month_partitions(source, live, tmp_path):
    source.product("p1", "home")
    source.order("march", datetime(2018, 3, 31))
    source.order("april", datetime(2018, 4, 1))
    live.catch_up(
        jobs.category_revenue,
        raw_order_items=[make_order_item("march", 1), make_order_item("april", 2)],
    )

    march_files = list(
        (tmp_path / "live" / "table").rglob("month=2018-03/part-*.parquet")
    )
    assert march_files
    with unreadable(march_files):
        table = live.catch_up(
            jobs.category_revenue, raw_order_items=[make_order_item("april", 3)]
        )
    assert collect_sorted_rows(table.read(), "month", "revenue") == [
        ("2018-03", 1),
        ("2018-04", 5),
    ]


def test_static_lookup_is_rewritten_only_when_source_changes(source, live, tmp_path):
    def run_batch(order_id: str) -> list[tuple]:
        return live.deliver(
            jobs.category_revenue,
            "items",
            raw_order_items=[make_order_item(order_id, 1)],
        )

    source.product("p1", "home")
    for i in range(40):
        source.order(f"o{i}")
    run_batch("o1")
    lookup_dir = tmp_path / "live" / "order_months"
    with unreadable(list_files_without_order("o2", lookup_dir)):
        assert run_batch("o2") == [(2,)]
    assert len(list(lookup_dir.iterdir())) == 1

    source.order("new")
    source.write()
    assert run_batch("new") == [(3,)]
