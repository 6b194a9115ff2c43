"""Read and write WARC 1.1 archives, with one gzip member per record and deduplicated payloads.

The ``manifest`` Parquet table in each folder lists its archives. It is committed last, so it
excludes orphan files left by failed or retried tasks.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.llm.task_files import TaskFolder, require_empty_folder
from marketlens.llm.tasks import map_rows
from marketlens.operators.joins import broadcast_if_small
from marketlens.storage.scratch import materialize
from marketlens.storage.warehouse import read_committed_parquet, write_parquet

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# WARC and HTTP format constants.
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = zlib.MAX_WBITS + 16

READ_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class ArchiveSettings:
    """Payloads under ``revisit_bytes`` are not deduplicated; files roll over at either limit."""

    revisit_bytes: int = 1000
    file_bytes: int = 2**30
    file_records: int = 100_000
    gzip_level: int = 3


class Record(NamedTuple):
    """A parsed WARC record, with the byte offset and length of its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to an empty folder.

    Among pages with the same payload, the one with the largest id is written as a response record
    and the rest as revisit records. Rows that tie on that id or have a null id are all responses.
    Null html becomes an empty payload, a missing URL defaults to ``about:blank``, and a missing
    ``captured_at`` defaults to the Unix epoch. Empty input produces only an empty manifest.
    """
    files = require_empty_folder(pages.sparkSession, folder)
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        F.sha1(payload).alias("digest"),
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        _format_warc_date(captured_at).alias("date"),
        payload.alias("payload"),
    )
    dedup_candidates = captures.filter(F.length("payload") >= settings.revisit_bytes)
    original_capture = F.max(F.struct("page_id", "url", "date")).alias("original")
    duplicates = (
        dedup_candidates.groupBy("digest")
        .agg(original_capture, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    originals = duplicates.select("digest", "original.*").toDF(
        "digest", "to_id", "to_url", "to_date"
    )

    with_originals = captures.join(
        broadcast_if_small(materialize(originals)), "digest", "left"
    )
    write_partition = partial(_write_files, files, settings)
    manifest = map_rows(
        with_originals, write_partition, "file string, records bigint, bytes bigint"
    )
    write_parquet(manifest, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each archive's ``file`` name and its ``records`` and ``bytes`` counts."""
    return read_committed_parquet(spark, f"{folder}/manifest")


def read_archive(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, validating each one's length and payload digest."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_CHUNK_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield Record(offset, length, *_parse_record(b"".join(chunks)))
        offset += length


def _format_warc_date(timestamp: Column | None) -> Column:
    if timestamp is None:
        return F.lit(UNKNOWN_DATE)
    # Format from epoch seconds so the result does not depend on the session time zone.
    epoch_seconds = F.unix_seconds(timestamp)
    utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    formatted = F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))
    return F.coalesce(formatted, F.lit(UNKNOWN_DATE))


def _write_files(
    files: TaskFolder, settings: ArchiveSettings, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.warc.gz"
        )
        num_records = num_bytes = 0
        with files.create(file_name) as stream:
            for row in chain([first_row], rows):
                num_bytes += stream.write(
                    zlib.compress(
                        _serialize_record(*row), settings.gzip_level, GZIP_WBITS
                    )
                )
                num_records += 1
                if (
                    num_bytes >= settings.file_bytes
                    or num_records >= settings.file_records
                ):
                    break
        yield file_name, num_records, num_bytes


def _capture_id_and_url(
    digest: str, page_id: int | None, url: str, date: str
) -> tuple[str, str]:
    """Return a capture's record id and its URL, percent-encoded so it cannot break a header."""
    target_uri = quote(url, safe=string.punctuation) or UNKNOWN_URL
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        target_uri,
    )


def _serialize_record(
    digest: str,
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    *original: object,
) -> bytes:
    original_page_id, _, original_date = original
    is_revisit = page_id is not None and original_page_id not in (None, page_id)
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    record_id, target_uri = _capture_id_and_url(digest, page_id, url, date)
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        original_record_id, original_target_uri = _capture_id_and_url(digest, *original)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            "WARC-Refers-To-Target-URI": original_target_uri,
            "WARC-Refers-To-Date": original_date,
            "Refers-To-Page-ID": original_page_id,
        }
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *header_lines]).encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    length = int(headers["Content-Length"])
    payload = body[:length].partition(BLANK_LINE)[2]
    digest_matches = (
        headers["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
    )
    if body[length:] != BLANK_LINE or not (
        digest_matches or headers["WARC-Type"] == REVISIT
    ):
        raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged.")
    return headers, payload
