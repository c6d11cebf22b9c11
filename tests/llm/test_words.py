"""Tests for word tokenization and hashing, using Python's string methods as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railshed.llm.arrays import from_binary, to_binary
from railshed.llm.words import SLICE_BYTES, Words, text_slices


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("ab \t\n\v\f\r\0é\xa0", max_size=40)
        | st.text("ab", max_size=40)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert tokens == sum(expected, [])
    assert tokenized.per_text(tokenized.starts).tolist() == [
        len(words) for words in expected
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_long_word_hash_depends_on_chunk_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    texts = [
        "".join(chunks),
        chunks[0] + chunks[2] + chunks[1],
        chunks[1] + chunks[0] + chunks[2],
    ]
    assert len(set(Words.of(pa.array(texts)).hashes())) == 3


def test_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(
        [
            "x" * size
            for size in (10, 3 * SLICE_BYTES, 0, SLICE_BYTES // 2, SLICE_BYTES, 1)
        ]
        + [None]
    )
    slices = list(text_slices(texts))
    assert len(slices) > 2
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    assert list(text_slices(texts[:0])) == []


def test_arrays_round_trip_through_binary_column():
    values, offsets = from_binary(to_binary(np.arange(7), [0, 2, 2, 7])[1:], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5, 6], [0, 0, 5])
