"""Test word hashing against a regex-based reference tokenizer."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm.words import SLICE_CHARS, hash_words
from tests.llm.texts import prose, split_words


def assert_one_to_one_word_hashes(texts: list[str]):
    hashes = hash_words(texts)
    words_per_text = [split_words(text) for text in texts]
    assert hashes.lengths().tolist() == list(map(len, words_per_text))
    pairs = set(
        zip(
            hashes.values.tolist(),
            (word for words in words_per_text for word in words),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@given(st.lists(st.text("abAB1éÉσςΣ\u0301字 \n\0.—😀", max_size=30), max_size=6))
def test_word_hashes_are_consistent_and_collision_free(texts):
    assert_one_to_one_word_hashes(texts)


def test_long_texts_and_words_are_hashed_without_truncation():
    word = "a" * 2 * SLICE_CHARS
    assert_one_to_one_word_hashes([prose(1, SLICE_CHARS), "", word, word + "b"])


def test_distinct_values_are_counted_per_text():
    distinct, counts = hash_words(["a a", "", "a b a a"]).distinct()
    assert distinct.lengths().tolist() == [1, 0, 2]
    assert [
        sorted(text_counts) for text_counts in np.split(counts, distinct.bounds[1:-1])
    ] == [[2], [], [1, 3]]
