"""Vectorized 64-bit hashing of the words in a batch of texts.

A word is a maximal run of word characters. Hashing is case-insensitive.
"""

import unicodedata
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# The base is odd so that its powers are invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 2**64)

# Characters hashed per slice, small enough to fit in the CPU cache.
SLICE_CHARS = 2**17


class Ragged(NamedTuple):
    """A ragged array with one list per text: ``values[bounds[i] : bounds[i + 1]]`` for text i."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, arrays: Sequence[np.ndarray]) -> "Ragged":
        """Build a ragged array by concatenating one or more arrays."""
        return cls(np.concatenate(arrays), np.cumsum([0, *map(len, arrays)]))

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the values at ``indices``, which must be in ascending order."""
        return self._make((self.values[indices], np.searchsorted(indices, self.bounds)))

    def padded(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values with ``pad_width`` zeros around each text, and their new indices."""
        indices = np.arange(len(self.values)) + (self.owners() + 1) * pad_width
        padded_values = np.zeros(
            len(self.values) + len(self.bounds) * pad_width, self.values.dtype
        )
        padded_values[indices] = self.values
        return padded_values, indices

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each text's distinct values in ascending order, and their counts in that text."""
        values = self.values.copy()
        for text_values in np.split(values, self.bounds[1:-1]):
            text_values.sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return self._replace(values=values).take(run_starts[:-1]), np.diff(run_starts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes every input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash from each start to the next, ignoring trailing zeros."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), INVERSE_HASH_BASE, np.uint64))
    return splitmix64(np.add.reduceat(values * powers, starts) * inverse_powers[starts])


def hash_patterns(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the ascending ``offsets`` from each index where all are in bounds."""
    hashes = np.zeros(len(values) - offsets[-1], np.uint64)
    for offset in offsets:
        hashes *= HASH_BASE
        hashes += values[offset : offset + len(hashes)]
    return hashes


def is_alphanumeric(char: str) -> bool:
    """Return whether the character is a Unicode letter, mark or digit."""
    return unicodedata.category(char)[0] in "LMN"


def is_not_space(char: str) -> bool:
    return not char.isspace()


def hash_words(
    texts: Sequence[str], is_word_character: Callable[[str], bool] = is_alphanumeric
) -> Ragged:
    """Return the hashes of each text's words, in order."""
    joined = " ".join(["", *texts, ""])
    hashes = [np.empty(0, np.uint64)]
    word_starts = [np.empty(0, np.int64)]
    slice_start = 0
    while slice_start < len(joined) - 1:
        slice_end = joined.find(" ", min(slice_start + SLICE_CHARS, len(joined) - 1))
        char_codes = _encode_characters(
            joined[slice_start:slice_end], is_word_character
        )
        in_word = char_codes != 0
        relative_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        hashes.append(hash_segments(char_codes, relative_starts))
        word_starts.append(relative_starts + slice_start)
        slice_start = slice_end
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Ragged(
        np.concatenate(hashes),
        np.searchsorted(np.concatenate(word_starts), text_starts),
    )


def _encode_characters(
    text: str, is_word_character: Callable[[str], bool]
) -> np.ndarray:
    """Map each word character to a case-insensitive code, and all other characters to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    codes = [
        zlib.crc32(char.casefold().encode()) + 1 if is_word_character(char) else 0
        for char in map(chr, distinct_code_points.tolist())
    ]
    lookup_table = np.zeros(distinct_code_points[-1] + 1, np.uint64)
    lookup_table[distinct_code_points] = splitmix64(np.array(codes, np.uint64))
    return lookup_table[code_points]
