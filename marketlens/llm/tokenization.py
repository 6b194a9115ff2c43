"""Batch text encoding with a ``tokenizers`` vocabulary, tokenizing each distinct word once."""

import json
import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketlens.llm.words import Ragged

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A worker clears its cache of encoded pieces once the pieces and their ids exceed this size.
MEMORY_BYTES = 48 * 2**20
PIECES_PER_CALL = 512
ID_LIST_TYPE = pa.list_(pa.int32())

# Regex for a space-prefixed word, and the character a byte-level vocabulary uses for that space.
SPACED_WORD, SPACE_MARK = r"^ \pL+$", "Ġ"

# A byte-level vocabulary maps these bytes, in order, to the code points starting at U+0100.
NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)


def default_vocabulary_path() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """A tokenizer for use in Spark tasks, loaded once on the driver and broadcast.

    Token ids match encoding each full text with ``add_special_tokens=False``. A special token's
    string is encoded as that token, or as ordinary text if ``special_as_text`` is set.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    worker tokenizes only the pieces missing from its cache. Other tokenizer types receive the
    full texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        special_as_text: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_file(path or default_vocabulary_path())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self._special_as_text = special_as_text
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        description = json.loads(tokenizer.to_str())
        self._cuts_words = _preserves_word_boundaries(description)
        self._spells_bytes = (description["decoder"] or {}).get("type") == "ByteLevel"
        word_start_ids = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.startswith(SPACE_MARK)
        ]
        self._starts_word = np.bincount(word_start_ids, minlength=self.size) > 0
        # Each worker deserializes a broadcast once and reuses it, so it also holds the piece cache.
        self._state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: Sequence[str]) -> Ragged:
        """Return the token ids of each text."""
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = _find_word_boundaries(np.frombuffer(content, np.uint8))
        for text, start, stop in zip(
            texts, text_offsets, text_offsets[1:], strict=False
        ):
            if not self._cuts_words or any(token in text for token in self._added):
                is_boundary[start:stop] = False
        # Drop any boundary before a text's last byte, since its lookahead read into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        buffers = pa.py_buffer(piece_offsets.astype(np.int32)), pa.py_buffer(content)
        ids = self._encode_pieces(
            pa.StringArray.from_buffers(len(piece_offsets) - 1, *buffers)
        )
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def decode(self, ids: Ragged, extra_tokens: Sequence[str] = ()) -> list[str]:
        """Decode each list of ids to text. Ids past the vocabulary index into ``extra_tokens``.

        A byte-level token always maps to the same bytes, so a whole batch is one table lookup.
        """
        if not self._spells_bytes:
            return [
                self._decode_one(ids.values[start:stop], extra_tokens)
                for start, stop in pairwise(ids.bounds)
            ]
        state = self._state.value
        if "spellings" not in state:
            state["spellings"] = _build_token_bytes(state["tokenizer"])
        lookup_table = pa.concat_arrays(
            [state["spellings"], pa.array(extra_tokens, pa.large_binary())]
        )
        tokens = pa.LargeListArray.from_arrays(
            ids.bounds, lookup_table.take(ids.values)
        )
        joined = pc.binary_join(tokens, pa.scalar(b"", lookup_table.type))
        return [content.decode(errors="replace") for content in joined.to_pylist()]

    def _decode_one(self, ids: np.ndarray, extra_tokens: Sequence[str]) -> str:
        def decode_segment(segment: np.ndarray) -> str:
            return self._state.value["tokenizer"].decode(
                segment.tolist(), skip_special_tokens=False
            )

        first, *rest = np.split(ids, np.flatnonzero(ids >= self.size))
        return decode_segment(first) + "".join(
            extra_tokens[segment[0] - self.size] + decode_segment(segment[1:])
            for segment in rest
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        state = self._state.value
        cached_pieces, cached_ids = state.pop(
            "pieces", (pieces[:0], pa.array([], ID_LIST_TYPE))
        )

        # Build the hash table on the batch's few distinct pieces and probe with the larger cache.
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        matches = pc.index_in(cached_pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.array(
            pc.match_substring_regex(distinct_pieces.take(misses), SPACED_WORD)
        )
        is_word &= self._cuts_words
        id_chunks = [cached_ids]
        for indices, encode in (
            (misses[is_word], self._run_together),
            (misses[~is_word], self._each),
        ):
            texts = distinct_pieces.take(indices)
            cache_indices[indices] = len(cached_pieces) + np.arange(len(indices))
            cached_pieces = pa.concat_arrays([cached_pieces, texts])
            for start in range(0, len(texts), PIECES_PER_CALL):
                id_chunks.append(
                    encode(texts[start : start + PIECES_PER_CALL].to_pylist())
                )
        cached_ids = pa.concat_arrays(id_chunks)
        if cached_pieces.nbytes + cached_ids.nbytes <= MEMORY_BYTES:
            state["pieces"] = cached_pieces, cached_ids
        return cached_ids.take(cache_indices).take(dict_encoded.indices)

    def _each(self, texts: list[str]) -> pa.ListArray:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._state.value["tokenizer"]
        tokenizer.encode_special_tokens = self._special_as_text
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _run_together(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed words as one string (twice as fast), then split the ids by word."""
        ids = self._each(["".join(words)]).values
        word_starts = np.flatnonzero(self._starts_word[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.append(word_starts, len(ids)).astype(np.int32), ids
        )


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the lookup table from token id to bytes for a byte-level vocabulary."""
    code_point_to_byte = dict(enumerate(NON_PRINTABLE_BYTES, 0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = added_token.content.encode()
    return pa.array(token_bytes, pa.large_binary())


def _preserves_word_boundaries(description: dict) -> bool:
    pre_tokenizer = description["pre_tokenizer"] or {}
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    added_tokens = [
        token["content"].replace(" ", "") for token in description["added_tokens"]
    ]
    has_normalizer_or_dropout = description["normalizer"] or description["model"].get(
        "dropout"
    )
    return byte_level_config.items() <= pre_tokenizer.items() and not (
        has_normalizer_or_dropout or any(map(str.isalpha, added_tokens))
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of offsets no token spans: after a Latin word and before a leading space."""
    starts_letter = ((content | 32) - ord("a")) < 26
    is_other_ascii = (content < 128) & ~starts_letter
    ends_letter = starts_letter.copy()
    # 0xC3 is the UTF-8 lead byte of the accented Latin-1 letters, but also of × and ÷.
    is_accented = (content[:-1] == 0xC3) & ((content[1:] | 32) != 0xB7)
    starts_letter[:-1] |= is_accented
    ends_letter[1:] |= is_accented
    starts_visible = starts_letter | ((content > 32) & (content < 127))

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ends_letter[:-1] & is_other_ascii[1:]
    is_boundary[:-2] |= (content[:-1] == ord(" ")) & starts_visible[1:]
    return is_boundary
