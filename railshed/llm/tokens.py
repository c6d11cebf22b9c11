"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import ctypes
import sys
from array import array
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railshed.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_binary,
)
from railshed.llm.words import Words, text_slices

_PIECES = "doc_id long, piece int, start long, length long, ids binary"

# Each worker caches up to 2**21 words and 2**23 token ids, which takes 64 MB.
_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 64
_SEPARATOR = "\x01"


class Encoder:
    """Encodes text with a ``tokenizers`` model, without adding special tokens.

    A model that uses an end-of-word suffix and discards whitespace encodes each word independently, so
    its results are cached per word and only cache misses are tokenized. Other models encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator, _ = self._encode_each([_SEPARATOR])
        probe_ids, _ = self._encode_each([f" {_SEPARATOR}\t\n\v\f\r{_SEPARATOR} "])
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = (
            has_word_suffix
            and probe_ids.tolist() == 2 * self._separator[:1].tolist() != []
        )
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(
            1 << _SLOT_BITS, [("key", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = array("I")

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches, which halves the cost.

        Falls back to one call per word if any word contains the separator.
        """
        lines = [
            f" {_SEPARATOR} ".join((*batch, ""))
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids, _ = self._encode_each(lines)
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        if len(self._pool) > _POOL_IDS:
            self._forget()

        words = Words.of(texts)
        keys = words.hashes()
        slots = (keys >> (64 - _SLOT_BITS)).astype(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        _, first_indices, inverse_indices = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        ids, lengths = self._encode_words(
            [words.data[start:end].decode() for start, end in spans]
        )

        new_entries = np.empty(len(unique_misses), self._slots.dtype)
        new_entries["key"], new_entries["length"] = keys[unique_misses], lengths
        new_entries["start"] = len(self._pool) + lengths_to_offsets(lengths)[:-1]
        self._pool.frombytes(ids.tobytes())
        self._slots[slots[unique_misses]] = new_entries
        entries[misses] = new_entries[inverse_indices]

        all_ids = np.frombuffer(self._pool, np.uint32).take(
            concat_ranges(entries["start"], entries["length"])
        )
        return all_ids, np.diff(
            lengths_to_offsets(entries["length"])[
                lengths_to_offsets(words.per_text(words.starts))
            ]
        )


def _release_freed_memory() -> None:
    """Release unused memory that Arrow and the C allocator retain from earlier tasks in this Python worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one chunk containing only
    ``end_id``. Null and duplicate ``doc_id`` values pass through; other input columns are ignored.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    # A broadcast value lives as long as its Python worker, so the encoder cached in it is reused across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
            _release_freed_memory()
        for batch in batches:
            for rows in text_slices(batch["text"]):
                ids, token_counts = state["encoder"].encode(batch["text"][rows])
                ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                    "<u4", copy=False
                )
                n_chunks = token_counts // capacity + 1
                doc_indices = segment_ids(n_chunks)
                chunk_indices = concat_ranges(0, n_chunks)
                lengths = np.minimum(
                    token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": chunk_indices.astype(np.int32),
                        "start": chunk_indices * capacity,
                        "length": lengths,
                        "ids": to_binary(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES)
