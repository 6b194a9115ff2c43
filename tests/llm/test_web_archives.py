"""Test that pages round-trip through WARC files and that the merged index is sorted."""

import gzip
import io
import random
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import capture_index, queries, warc
from marketlens.llm.loser_tree import merge_sorted
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import prose, run_sql_file, with_conflicting_columns
from tests.tables import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SQL = Path(warc.__file__).parent / "sql" / "archive_records.sql"


@given(st.lists(st.lists(st.text("abc", max_size=2)).map(sorted), max_size=9))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(merge_sorted(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://me@blog.example.org:8080?x", "org,example,blog:8080)/?x"),
        ("http://[::1]/", "[::1])/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert capture_index.url_key(url) == key


def test_edge_case_pages_match_reference_sql_and_round_trip(spark, tmp_path):
    at_threshold_html = "é" * 500
    below_threshold_html = "x" * 999
    long_html = prose(1, 400_000)
    # A synthetic URL and payload that attempt to inject WARC headers and record delimiters.
    injection_row = (
        9,
        "http://a.example/\r\nWARC-Type: revisit é",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    )
    rows = [
        (page_id, "http://a.example/", at_threshold_html)
        for page_id in (-1, 0, 0, 3, 3, None)
    ]
    rows += [
        (4, None, below_threshold_html),
        (5, "", below_threshold_html),
        (6, "x", None),
        (7, "y", ""),
        (8, "z", long_html),
        injection_row,
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    archive_dir = str(tmp_path / "web archives")
    with_conflicting_columns(pages_df).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    archived_df = queries.archived_pages(spark, str(tmp_path), archive_dir)
    assert_same_rows(
        collect_sorted_rows(archived_df, *archived_df.columns[:5]),
        run_sql_file(RECORDS_SQL, pages=pages_df),
    )
    assert collect_sorted_rows(archived_df.filter("refers_to = 3"), "page_id") == [
        (-1,),
        (0,),
        (0,),
    ]
    histories_df = capture_index.build_capture_histories(
        capture_index.read_index(spark, archive_dir)
    )
    restored_df = capture_index.read_pages(histories_df, archive_dir)
    assert collect_sorted_rows(restored_df, "page_id", "html") == collect_sorted_rows(
        pages_df.fillna(""), "page_id", "html"
    )


def test_multi_pass_merge_sorts_index_and_splits_hot_url_across_tasks(spark, tmp_path):
    rng, archive_dir = random.Random(1), str(tmp_path)
    hosts = ["hot" if n % 3 == 0 else f"h{rng.randrange(30)}" for n in range(300)]
    rows = [
        (n, f"http://{host}.example/", "", rng.randrange(50))
        for n, host in enumerate(hosts)
    ]
    pages_df = make_df(spark, f"{PAGES_SCHEMA}, second bigint", rows)
    captured_at = F.timestamp_seconds("second")
    small_file_settings = warc.ArchiveSettings(file_records=29)
    warc.write_archives(pages_df, archive_dir, captured_at, small_file_settings)
    # Simulate an orphaned file left by a failed task attempt.
    (tmp_path / "part-0000000-lost.warc.gz").write_bytes(
        next(tmp_path.glob("*.gz")).read_bytes()
    )
    capture_index.build_index(
        spark, archive_dir, capture_index.MergeSettings(4, 8, fan_in=3)
    )

    index_df = capture_index.build_capture_histories(
        capture_index.read_index(spark, archive_dir)
    )
    timestamps_by_key = defaultdict(list)
    for host, second in sorted(zip(hosts, (row[3] for row in rows), strict=True)):
        timestamps_by_key[f"example,{host})/"].append(f"197001010000{second:02d}")
    expected = [
        (key, timestamp, capture_number, len(timestamps))
        for key, timestamps in timestamps_by_key.items()
        for capture_number, timestamp in enumerate(timestamps, start=1)
    ]
    actual = collect_sorted_rows(
        index_df, "position", "url_key", "timestamp", "capture", "captures"
    )
    assert actual == [(position, *capture) for position, capture in enumerate(expected)]
    assert collect_sorted_rows(index_df, "page_id") == [(n,) for n in range(300)]

    parts = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("index/*.cdxj.gz")
    ]
    assert max(part.count(b"\n") for part in parts) < 50
    assert capture_index.read_index(spark, archive_dir, "example,hot)").count() == 100


def test_revisit_references_response_record_and_corruption_is_detected(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", "x" * 1000) for n in (1, 2)]
    warc.write_archives(make_df(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path))
    content = next(tmp_path.glob("*.warc.gz")).read_bytes()
    revisit, response = warc.read_archive(io.BytesIO(content))
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
    assert revisit.headers["WARC-Refers-To"] == response.headers["WARC-Record-ID"]
    assert (revisit.payload, response.payload) == (b"", b"x" * 1000)

    # Deliberately corrupt the archive in two ways: truncate it, and modify its payload.
    tampered = gzip.compress(
        gzip.decompress(content[response.offset :]).replace(b"xxx", b"xyx")
    )
    for corrupted in (content[:-3], tampered):
        with pytest.raises(ValueError, match="ends inside|damaged"):
            list(warc.read_archive(io.BytesIO(corrupted)))


def test_empty_input_produces_empty_index(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
