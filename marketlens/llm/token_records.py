"""Token ids stored as length-delimited binary records, with an offset index for random access.

Each file is a sequence of records, one per document. All numbers are little-endian::

    uint64 payload length | uint32 length checksum | payload | uint32 payload checksum
    payload = int64 doc_id | bool has_id | uint8 bytes per token id (2 or 4) | token ids

Checksums are zlib CRC-32 values masked with a rotation and an addition, because a plain CRC is weak
on data that contains CRCs. The index is a Parquet table in the ``index`` subdirectory. It is
committed after all files are fully written, so a directory without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.llm.task_files import TaskFolder, resolve_folder, require_empty_folder
from marketlens.llm.tasks import (
    Batches,
    rows_to_column_batches,
    batches_to_rows,
    map_batches,
)
from marketlens.llm.tokenization import Encoder
from marketlens.storage.warehouse import read_committed_parquet, write_parquet

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_FORMAT = "<q?B"
MASK_ROTATION, MASK_DELTA = 15, 0xA282EAD8

TARGET_FILE_BYTES = 256 * 2**20
READ_CHUNK_BYTES = 2 * 2**20
INDEX_SCHEMA = (
    "doc_id bigint, n_tokens bigint, file string, offset bigint, length bigint, "
    "part int, start_in_part bigint"
)


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = (crc >> MASK_ROTATION) | (crc << (32 - MASK_ROTATION))
    return ((rotated + MASK_DELTA) % 2**32).to_bytes(CHECKSUM_BYTES, "little")


def frame_record(payload: bytes) -> bytes:
    """Wrap a payload with its length prefix and checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and checksums and return its payload."""
    payload = record[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise CorruptRecordError("A record does not match its length or checksums.")
    return payload


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    encoder: Encoder,
    end_id: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the records to an empty directory.

    Records are sorted by ``doc_id``, nulls first, across files in name order. Rows with the same id
    each get a record, sorted by text. Null text is treated as empty and encodes to just ``end_id``.
    Files roll over after the record that reaches ``file_bytes``. Empty input produces only an empty
    index. Task retries are idempotent: they write the same bytes to the same file names.
    """
    files = require_empty_folder(docs.sparkSession, output_dir)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "text", text_or_empty()
    )

    def encode_and_write(batches: Batches) -> Iterator[list]:
        return rows_to_column_batches(
            _write_partition(
                _encode_records(batches, encoder, end_id), files, file_bytes
            )
        )

    write_parquet(
        map_batches(sorted_texts, encode_and_write, INDEX_SCHEMA), f"{output_dir}/index"
    )


def read_index(spark: SparkSession, records_dir: str) -> DataFrame:
    """Read the index, with one row per record.

    Columns are ``doc_id``, ``start``, ``n_tokens``, ``file``, and the byte ``offset`` and
    ``length``. ``start`` is the total number of tokens in all preceding records.
    """
    index = read_committed_parquet(spark, f"{records_dir}/index")
    # This aggregate is small: one row per writer task.
    part_totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    joined = index.join(
        F.broadcast(part_totals.select("part", part_offset.alias("before"))), "part"
    )
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "file", "offset", "length")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a pseudorandom order that is deterministic for a given seed."""
    return index.orderBy(F.xxhash64(F.lit(seed), "start"), "start")


def read_token_records(index: DataFrame, records_dir: str) -> DataFrame:
    """Read and validate the records referenced by ``index``, preserving its row order.

    Columns are ``doc_id``, ``start`` and ``ids`` (packed little-endian uint32 values). Contiguous
    records in a file are fetched in a single read.
    """
    read_partition = partial(
        _read_records, resolve_folder(index.sparkSession, records_dir)
    )
    locations = index.select("file", "offset", "length", "start")
    return map_batches(
        locations, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _encode_records(batches: Batches, encoder: Encoder, end_id: int) -> Iterator[tuple]:
    width = 2 if max(encoder.size - 1, end_id) < 2**16 else 4
    end_token = end_id.to_bytes(width, "little")
    for batch in batches:
        encoded = encoder.encode(batch[1].to_pylist())
        sequences = np.split(encoded.values.astype(f"<u{width}"), encoded.bounds[1:-1])
        for doc_id, ids in zip(batch[0].to_pylist(), sequences, strict=False):
            header = struct.pack(HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
            yield doc_id, len(ids) + 1, frame_record(header + ids.tobytes() + end_token)


def _write_partition(
    records: Iterator[tuple], files: TaskFolder, file_bytes: int
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    for file_index, first_record in enumerate(records):
        file_name = f"part-{partition_id:07d}-{file_index:05d}.records"
        offset = 0
        with files.create(file_name) as stream:
            for doc_id, n_tokens, record in chain([first_record], records):
                stream.write(record)
                yield doc_id, n_tokens, file_name, offset, len(
                    record
                ), partition_id, start
                offset, start = offset + len(record), start + n_tokens
                if offset >= file_bytes:
                    break


def _read_records(files: TaskFolder, batches: Batches) -> Iterator[tuple]:
    for chunk in _coalesce_reads(batches_to_rows(batches)):
        file_names, offsets, lengths, starts = zip(*chunk, strict=True)
        content = files.read(file_names[0], offsets[0], sum(lengths))
        doc_ids, sequences = [], []
        for offset, length in zip(offsets, lengths, strict=True):
            payload = unframe_record(
                content[offset - offsets[0] : offset - offsets[0] + length]
            )
            doc_id, has_id, width = struct.unpack_from(HEADER_FORMAT, payload)
            ids = np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(HEADER_FORMAT)
            )
            doc_ids.append(doc_id if has_id else None)
            sequences.append(ids.astype("<u4").tobytes())
        yield doc_ids, list(starts), sequences


def _coalesce_reads(locations: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group contiguous records in the same file into chunks of up to about ``READ_CHUNK_BYTES``."""
    chunk, expected_position = [], None
    for location in locations:
        file_name, offset, length, _ = location
        if chunk and (
            (file_name, offset) != expected_position
            or offset - chunk[0][1] >= READ_CHUNK_BYTES
        ):
            yield chunk
            chunk = []
        chunk.append(location)
        expected_position = file_name, offset + length
    if chunk:
        yield chunk
