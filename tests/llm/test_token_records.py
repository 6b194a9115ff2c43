"""Test that token ids match the reference tokenizer and round-trip through record files."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from marketlens.llm import queries, token_records, tokenization
from marketlens.llm.corpus import read_table
from marketlens.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from marketlens.llm.tokenization import Encoder, default_vocabulary_path
from marketlens.llm.words import Ragged
from tests.comparison import collect_sorted_rows
from tests.llm.texts import make_documents_df, prose, with_conflicting_columns
from tests.tables import make_df

TEXT_FRAGMENTS = [
    *"ab Z  '\n\t.1éÀ×÷字😀\u00a0\u2003\x85\x1c\0",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def parse_records(records_dir: Path) -> list[tuple]:
    """Parse each record's document id and token ids without the index or the library's reader."""

    def masked_crc32(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    content = b"".join(map(Path.read_bytes, sorted(records_dir.glob("*.records"))))
    records = []
    while content:
        length, length_crc = struct.unpack_from("<QI", content)
        payload, payload_crc = struct.unpack_from(f"<{length}sI", content, 12)
        assert (length_crc, payload_crc) == (
            masked_crc32(content[:8]),
            masked_crc32(payload),
        )
        doc_id, has_id, width = struct.unpack_from("<q?B", payload)
        ids = np.frombuffer(payload[10:], f"<u{width}").tolist()
        records.append((doc_id if has_id else None, ids))
        content = content[length + 16 :]
    return records


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_decoding_matches_tokenizer_for_all_ids(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    encoder = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    all_ids = np.random.default_rng(1).permutation(encoder.size)
    sequences = [all_ids[:0], *np.array_split(all_ids, 5000), all_ids[:0]]
    expected = tokenizer.decode_batch(
        [ids.tolist() for ids in sequences], skip_special_tokens=False
    )
    assert encoder.decode(Ragged.of(sequences)) == expected

    ids_with_markers = np.array([encoder.size + 1, *sequences[1], encoder.size])
    assert encoder.decode(Ragged.of([ids_with_markers]), ["»", "«"]) == [
        f"«{expected[1]}»"
    ]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    spark, monkeypatch, vocabulary, special_as_text
):
    monkeypatch.setattr(tokenization, "MEMORY_BYTES", 100_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(1)
    encoder = Encoder(spark, path, special_as_text)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    for batch_size in range(120):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        encoded = encoder.encode(texts)
        actual = [
            encoded.values[start:stop].tolist()
            for start, stop in pairwise(encoded.bounds)
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_case_rows_are_written_sorted_and_readable_in_shuffled_order(
    spark, encoder, tmp_path
):
    rows = [(None, "no id"), (-5, None), (0, ""), (1, "a"), (1, "a"), (1, "b!")]
    rows.append((2, prose(1, 100_000)))
    rows += [(2**62 + n, prose(n, 30)) for n in range(60)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows[::-1])
    ).repartition(3)
    output_dir = tmp_path / "token records"
    write_token_records(docs, str(output_dir), encoder, file_bytes=1000)

    doc_ids = [row[0] for row in rows]
    sequences = reference_token_ids([row[1] for row in rows])
    assert parse_records(output_dir) == list(zip(doc_ids, sequences, strict=True))
    assert len(list(output_dir.glob("*.records"))) > 8

    offsets = accumulate(map(len, sequences), initial=0)
    packed = [np.array(ids, "<u4").tobytes() for ids in sequences]
    expected = list(zip(doc_ids, offsets, packed, strict=False))
    index_df = read_index(spark, str(output_dir))
    shuffled, same_seed_records, other_seed_records = (
        read_token_records(
            token_records.shuffle_index(index_df, seed), str(output_dir)
        ).collect()
        for seed in (1, 1, 2)
    )
    assert expected != shuffled == same_seed_records != other_seed_records
    assert sorted(shuffled, key=lambda record: record[1]) == expected


def test_ids_above_uint16_range_are_stored_as_uint32(spark, encoder, tmp_path):
    write_token_records(
        make_documents_df(spark, ["!"]), str(tmp_path), encoder, end_id=70_000
    )
    assert parse_records(tmp_path) == [(0, [0, 70_000])]


def test_detects_corruption_at_any_byte_of_record(spark, encoder, tmp_path):
    write_token_records(make_documents_df(spark, ["some text"]), str(tmp_path), encoder)
    path = next(tmp_path.glob("*.records"))
    record = path.read_bytes()
    # Deliberately corrupt each byte in turn by flipping one bit.
    for offset, byte in enumerate(record):
        with pytest.raises(token_records.CorruptRecordError):
            token_records.unframe_record(
                record[:offset] + bytes([byte ^ 1]) + record[offset + 1 :]
            )
    path.write_bytes(record[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    write_token_records(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_records(read_index(spark, str(tmp_path)), str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(make_documents_df(spark, ["a"]), str(tmp_path), encoder)


def test_token_offsets_are_cumulative_across_tasks(
    spark, sample_dir, as_on_a_cluster, tmp_path
):
    docs = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    sequences = reference_token_ids([text for _, text in docs])
    offsets = accumulate(map(len, sequences), initial=0)
    assert collect_sorted_rows(
        queries.tokenized_documents(spark, sample_dir, str(tmp_path))
    ) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), offset, ids in zip(docs, offsets, sequences, strict=False)
    ]
    assert len(list(tmp_path.glob("*.records"))) > 16
