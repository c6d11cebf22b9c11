"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railshed.llm.arrays import (
    run_start_mask,
    from_binary,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

SLICE_BYTES = 1 << 20
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def byte_class(characters: str, negate: bool = False) -> bytes:
    """Build a translation table that maps the given ASCII characters to 1, or all other bytes if ``negate`` is set."""
    return bytes((chr(byte) in characters) != negate for byte in range(256))


NON_SPACE_BYTES = byte_class(string.whitespace, negate=True)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about a megabyte each, to bound the size of intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes + 1)[:-1] // SLICE_BYTES)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Words:
    """Newline-terminated texts concatenated in ``data``, with the byte span of every word."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE_BYTES) -> Words:
        """Tokenise texts into maximal runs of ``word_bytes``. Null text is treated as empty."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        data, text_offsets = from_binary(terminated, np.uint8)
        data = data.tobytes()
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        return cls(data, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy())

    def positions_of(self, byte_table: bytes) -> np.ndarray:
        """Return the position in ``data`` of every byte that matches a :func:`byte_class` table."""
        return np.flatnonzero(np.frombuffer(self.data.translate(byte_table), bool))

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the ascending byte ``positions`` fall in each text."""
        return np.diff(np.searchsorted(positions, self.text_offsets))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack one to eight bytes at each position into a 64-bit integer."""
        windows = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        return windows[positions] << np.asarray(
            64 - 8 * np.minimum(lengths, 8), np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Hash every word to 64 bits, eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = (
            splitmix64(self.read(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO
        )
        long_word_ids = np.flatnonzero(lengths > 8)
        if len(long_word_ids):
            extra_chunks = (lengths[long_word_ids] - 1) // 8
            word_ids = np.repeat(long_word_ids, extra_chunks)
            chunk_offsets = 8 * concat_ranges(1, extra_chunks)
            chunk_hashes = splitmix64(
                self.read(
                    self.starts[word_ids] + chunk_offsets,
                    lengths[word_ids] - chunk_offsets,
                )
            )
            hashes[long_word_ids] += np.add.reduceat(
                splitmix64(chunk_hashes + chunk_offsets.astype(np.uint64)),
                lengths_to_offsets(extra_chunks)[:-1],
            )
        return splitmix64(hashes)


def ngram_hashes(
    word_hashes: np.ndarray, word_positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram ending at each word, using fewer than ``ngram_size`` words at the start of a text.

    ``word_positions`` holds each word's index within its own text.
    """
    hashes = word_hashes
    text_starts = np.flatnonzero(word_positions == 0)
    for _ in range(ngram_size - 1):
        hashes = np.roll(hashes, 1) * GOLDEN_RATIO
        hashes[text_starts] = 0
        hashes += word_hashes
    return splitmix64(hashes)
