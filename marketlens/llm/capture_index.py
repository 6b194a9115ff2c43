"""An index of all captures in a folder of WARC archives, sorted by URL key and timestamp.

The index uses the CDXJ format: each line has a URL key, a 14-digit timestamp and a JSON object. It
is built with an external merge sort, starting from one sorted run per archive. Runs are stored as
gzip blocks, and a block table records each block's first and last line. Each pass merges up to
``fan_in`` runs into one. The block table is used to range-partition the merge evenly, so a skewed
host or URL is spread across many tasks, and a task holds only one block per run in memory.
"""

import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.loser_tree import merge_sorted
from marketlens.llm.task_files import TaskFolder, resolve_folder, require_empty_folder
from marketlens.llm.tasks import map_rows
from marketlens.llm.warc import (
    GZIP_WBITS,
    RESPONSE,
    Record,
    read_archive,
    read_manifest,
)
from marketlens.operators.joins import join_summary
from marketlens.operators.ranking import with_row_number, with_exclusive_cumsum
from marketlens.operators.rows import union_all
from marketlens.storage.scratch import (
    materialize_as_parquet,
    materialize,
    new_scratch_path,
)
from marketlens.storage.warehouse import read_committed_parquet, write_parquet

BLOCK_SCHEMA = "run bigint, first string, last string, lines bigint, file string, offset bigint, length bigint"
FIELD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, stored_bytes bigint, "
    "refers_to bigint, file string, offset bigint, length bigint"
)

# Skips the scheme and userinfo, which URL keys ignore, and captures host, port, path and query.
URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?(.*))?"
)
DEFAULT_PORTS = (":", ":80", ":443")


@dataclass(frozen=True)
class MergeSettings:
    """A task merges about ``task_blocks`` blocks of ``block_lines`` lines from ``fan_in`` runs."""

    block_lines: int = 1000
    task_blocks: int = 200
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("A merge needs at least two runs at a time.")


def url_key(url: str) -> str:
    """Return a SURT-style key, such as ``com,example)/a?x=1``, that sorts a site's pages together.

    The key ignores case, scheme, userinfo, ``www``, default ports, the fragment and query parameter
    order. Input that does not parse as a URL is only lowercased.
    """
    if not (url_match := URL_PATTERN.fullmatch(url.lower().partition("#")[0])):
        return url.lower()
    host, port, path, query = url_match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{'' if port in DEFAULT_PORTS else port}){path or '/'}{sorted_query}"


def build_index(
    spark: SparkSession, folder: str, settings: MergeSettings = MergeSettings()
) -> None:
    """Index every record of the archives in ``folder`` and write to its ``index`` subfolder.

    Captures with the same key and timestamp are all kept, sorted by their JSON. If there are no
    archives, the index is empty. Intermediate runs are written to the shared scratch folder.
    """
    index_folder = require_empty_folder(spark, f"{folder}/index")
    scratch_folder = require_empty_folder(
        spark, new_scratch_path(spark, "capture-runs")
    )
    manifest = read_manifest(spark, folder).select("file")
    num_runs = max(manifest.count(), 1)
    numbered_files = with_row_number(manifest, ["file"]).select(
        F.col("position").cast("int"), "file"
    )

    write_runs = partial(
        _write_sorted_runs, resolve_folder(spark, folder), scratch_folder, settings
    )
    blocks = materialize(
        map_rows(
            numbered_files.repartitionById(num_runs, "position"),
            write_runs,
            BLOCK_SCHEMA,
        )
    )
    while (num_runs := math.ceil(num_runs / settings.fan_in)) > 1:
        blocks = _merge_pass(blocks, num_runs, scratch_folder, scratch_folder, settings)
    blocks = _merge_pass(blocks, 1, scratch_folder, index_folder, settings)
    write_parquet(
        with_exclusive_cumsum(blocks, "lines", ["first"]), f"{folder}/index/blocks"
    )


def read_index(spark: SparkSession, folder: str, key_prefix: str = "") -> DataFrame:
    """Read the captures whose ``url_key`` starts with ``key_prefix``, pruning blocks by key range.

    ``position`` is the zero-based position in the full index, and ``timestamp`` has 14 digits.
    ``file``, ``offset`` and ``length`` give the record's location.
    """
    index_folder = resolve_folder(spark, f"{folder}/index")
    prefix_length = F.lit(len(key_prefix))
    blocks = read_committed_parquet(spark, f"{folder}/index/blocks").filter(
        F.lit(key_prefix).between(
            F.left("first", prefix_length), F.left("last", prefix_length)
        )
    )

    def read_matching_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for start_position, *location in rows:
            for position, line in enumerate(
                _read_block(index_folder, *location), start_position
            ):
                if line.startswith(key_prefix):
                    yield position, *line.split(" ", 2)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = blocks.select("total_before", "file", "offset", "length").repartition(
        num_partitions
    )
    lines = map_rows(
        locations,
        read_matching_lines,
        "position bigint, url_key string, timestamp string, json string",
    )
    return lines.select("*", F.inline(F.array(F.from_json("json", FIELD_SCHEMA)))).drop(
        "json"
    )


def build_capture_histories(index: DataFrame) -> DataFrame:
    """Add ``capture``, a 1-based chronological number per URL key, and ``captures``, the key's count.

    ``payload_bytes`` and ``payload_at`` come from the response record that stores the capture's
    payload. They are null for a revisit whose response is not in ``index``.
    """
    # Spark would otherwise estimate the index's size from the small block table and broadcast it.
    index = materialize_as_parquet(index, "captures")
    key_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    responses_by_digest = index.filter(F.col("record_type") == RESPONSE).groupBy(
        "payload_digest"
    )
    payloads = responses_by_digest.agg(
        F.max("stored_bytes").alias("payload_bytes"),
        F.min(F.struct("file", "offset", "length")).alias("payload_at"),
    )
    capture_number = F.col("position") - F.col("first") + 1
    numbered_captures = (
        join_summary(index, key_stats, "url_key")
        .withColumn("capture", capture_number)
        .drop("first")
    )
    return join_summary(numbered_captures, payloads, "payload_digest", "left")


def read_pages(histories: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for ``build_capture_histories`` rows, including revisits."""
    archives = resolve_folder(histories.sparkSession, folder)

    def fetch_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, location in rows:
            record = location and next(
                read_archive(io.BytesIO(archives.read(*location.values())))
            )
            yield page_id, url, record and record.payload.decode()

    page_locations = histories.select("page_id", "url", "payload_at")
    return map_rows(
        page_locations, fetch_pages, "page_id bigint, url string, html string"
    )


def _format_index_line(file_name: str, record: Record) -> str:
    headers = record.headers
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    fields = {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "stored_bytes": len(record.payload),
        "refers_to": refers_to and int(refers_to),
        "file": file_name,
        "offset": record.offset,
        "length": record.length,
    }
    timestamp = re.sub(r"\D", "", headers["WARC-Date"])
    return f"{url_key(fields['url'])} {timestamp} {json.dumps(fields)}"


def _write_sorted_runs(
    archives: TaskFolder,
    target: TaskFolder,
    settings: MergeSettings,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    for run_id, file_name in rows:
        with archives.open(file_name) as stream:
            lines = sorted(
                _format_index_line(file_name, record) for record in read_archive(stream)
            )
        yield from _write_blocks(target, run_id, lines, settings)


def _write_blocks(
    target: TaskFolder, run_id: int, lines: Iterable[str], settings: MergeSettings
) -> Iterator[tuple]:
    file_name = f"{uuid.uuid4().hex}.cdxj.gz"
    offset = 0
    with target.create(file_name) as stream:
        for block in batched(lines, settings.block_lines):
            length = stream.write(
                zlib.compress("\n".join([*block, ""]).encode(), 1, GZIP_WBITS)
            )
            yield run_id, block[0], block[-1], len(block), file_name, offset, length
            offset += length


def _read_block(
    source: TaskFolder, file_name: str, offset: int, length: int
) -> list[str]:
    return (
        zlib.decompress(source.read(file_name, offset, length), GZIP_WBITS)
        .decode()
        .splitlines()
    )


def _merge_pass(
    blocks: DataFrame,
    num_runs: int,
    source: TaskFolder,
    target: TaskFolder,
    settings: MergeSettings,
) -> DataFrame:
    """Merge the sorted runs in ``blocks`` into ``num_runs`` longer runs."""

    def read_range(run_blocks: list[dict], low: str, high: str | None) -> Iterator[str]:
        for block in run_blocks:
            lines = _read_block(source, block["file"], block["offset"], block["length"])
            yield from (
                line for line in lines if low <= line and (high is None or line < high)
            )

    def merge_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for merged_run_id, low, high, input_blocks in ranges:
            blocks_by_run = groupby(input_blocks, key=lambda block: block["run"])
            streams = [
                read_range(list(run_blocks), low, high)
                for _, run_blocks in blocks_by_run
            ]
            yield from _write_blocks(
                target, merged_run_id, merge_sorted(streams), settings
            )

    num_partitions = blocks.count() // settings.task_blocks + num_runs
    ranges = _plan_merge_ranges(
        blocks.withColumn("merged", F.col("run") % num_runs), settings.task_blocks
    )
    return materialize(
        map_rows(ranges.repartition(num_partitions), merge_ranges, BLOCK_SCHEMA)
    )


def _plan_merge_ranges(blocks: DataFrame, blocks_per_task: int) -> DataFrame:
    """Split each ``merged`` run into ``[low, high)`` ranges and list the blocks overlapping each."""
    block = F.struct("run", "first", "file", "offset", "length").alias("block")
    endpoints = blocks.select(
        "merged", block, F.explode(F.array("first", "last")).alias("line")
    )
    endpoint_index = F.col("position") - 1
    range_size = 2 * blocks_per_task
    part = F.col("part")
    ranked = with_row_number(endpoints, ["line"], ["merged"]).withColumn(
        "part", F.floor(endpoint_index / range_size)
    )

    boundaries = ranked.filter(endpoint_index % range_size == 0)
    overlapping_parts = F.sequence(F.min(part), F.max(part)).alias("parts")
    block_spans = ranked.groupBy("merged", "block").agg(overlapping_parts)
    range_components = [
        block_spans.select("merged", F.explode("parts").alias("part"), "block"),
        boundaries.select("merged", part, F.col("line").alias("low")),
        boundaries.select(
            "merged", (part - 1).alias("part"), F.col("line").alias("high")
        ),
    ]
    ranges = union_all(range_components).filter(part >= 0).groupBy("merged", "part")
    input_blocks = F.sort_array(F.collect_list("block"))
    return ranges.agg(F.max("low"), F.max("high"), input_blocks).drop("part")
