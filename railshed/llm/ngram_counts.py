"""Join every n-gram in a corpus to a hash-partitioned count table.

This is equivalent to ``ngrams JOIN (SELECT ngram, count(*) FROM ngrams GROUP BY ngram)``. With one row per
n-gram, that query would shuffle many times the corpus size, so each row holds a packed, sorted run instead:

1. Documents are materialized once, in blocks of about 500,000 hashed words.
2. Each block explodes and pre-aggregates its n-grams, then shuffles the distinct keys to their hash
   partitions. A block emits each n-gram only once, so frequent n-grams do not cause skew.
3. Each partition aggregates its share of the count table and joins it to the runs it received.
4. The totals are shuffled back to their blocks in request order, so the keys can be omitted.

A partition receives runs from at most about a thousand full blocks. Larger corpora use tree aggregation,
merging that many blocks at a time, which keeps task size bounded and runs long.

The count table can also be exported to or loaded from rows. Both process one hash range at a time, so
only a subset of the n-grams is on disk alongside the table.

N-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railshed.llm.arrays import (
    run_start_mask,
    from_binary,
    segment_ids,
    concat_ranges,
    to_binary,
)
from railshed.llm.dataflow import store
from railshed.llm.words import Words, ngram_hashes, text_slices

_BLOCKS_SCHEMA = (
    "doc_ids binary, lengths binary, n_words long, vocabulary binary, codes binary"
)
_TOTALS_SCHEMA = "sender long, partition long, small_counts binary, large_counts binary"
_RUNS_SCHEMA = f"{_TOTALS_SCHEMA}, keys binary"
_LARGE_COUNT_SENTINEL = 255
_MIN_PARTITION_BITS = 4
_MAX_RANGE_BITS = 2


@dataclass(frozen=True)
class Layout:
    """Task sizing: words per block and log2 of the runs each block emits. Does not affect results."""

    block_words: int = 500_000
    fan_out_bits: int = 10


@dataclass(frozen=True)
class NgramSpec:
    """N-grams of ``width`` words. If ``short_texts`` is set, a shorter text counts as a single n-gram."""

    width: int
    short_texts: bool = False


@dataclass(frozen=True)
class HashRange:
    """An inclusive range of signed hashes from ``first`` to ``last``. Defaults to the full range."""

    first: int = -(1 << 63)
    last: int = (1 << 63) - 1

    def pick(self, keys: np.ndarray) -> np.ndarray:
        """Return the keys that fall within the range."""
        signed = keys.view(np.int64)
        return (
            keys
            if self == HashRange()
            else keys.compress((signed >= self.first) & (signed <= self.last))
        )


class BlockCounts(NamedTuple):
    """N-gram counts for one block. The first four fields have one entry per (n-gram, document) pair."""

    keys: np.ndarray
    documents: np.ndarray
    in_document: np.ndarray
    in_corpus: np.ndarray
    last_words: np.ndarray
    """Position of the last word of each occurrence, grouped by entry."""


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of complete documents: their ids, word counts and concatenated word hashes."""

    number: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    def explode(self, spec: NgramSpec) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and last-word position of every n-gram."""
        positions = concat_ranges(0, self.lengths)
        is_ngram_end = positions >= spec.width - 1
        if spec.short_texts:
            is_ngram_end[np.cumsum(self.lengths)[self.lengths > 0] - 1] = True
        return ngram_hashes(self.words, positions, spec.width)[
            is_ngram_end
        ], np.flatnonzero(is_ngram_end)

    def tally(self, spec: NgramSpec, totals: np.ndarray) -> BlockCounts:
        """Count n-grams per document and attach ``totals``, the distinct n-grams' corpus counts in hash order."""
        keys, last_words = self.explode(spec)
        order = np.argsort(keys, kind="stable")
        keys, last_words = keys[order], last_words[order]
        documents = segment_ids(self.lengths)[last_words]
        is_new_key = run_start_mask(keys)
        starts = np.flatnonzero(is_new_key | run_start_mask(documents))
        corpus_counts = totals[np.cumsum(is_new_key[starts]) - 1]
        return BlockCounts(
            keys[starts],
            documents[starts],
            np.diff(starts, append=len(keys)),
            corpus_counts,
            last_words,
        )


def _pack_block(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc_ids, lengths, words = (np.concatenate(column) for column in zip(*chunks))
    encoded = pa.array(words).dictionary_encode()
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "doc_ids": [doc_ids.tobytes()],
            "lengths": [lengths.tobytes()],
            "n_words": [len(words)],
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def _unpack_block(row: dict) -> DocumentBlock:
    byte_planes = np.frombuffer(
        pa.decompress(row["codes"], 4 * row["n_words"], "zstd"), np.uint8
    )
    codes = np.frombuffer(byte_planes.reshape(4, -1).T.tobytes(), np.int32)
    doc_ids, lengths = (
        np.frombuffer(row[name], np.int64) for name in ("doc_ids", "lengths")
    )
    return DocumentBlock(
        row["block"],
        doc_ids,
        lengths,
        np.frombuffer(row["vocabulary"], np.uint64)[codes],
    )


def _blocks(docs: DataFrame, block_words: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, size = [], 0
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = Words.of(pc.ascii_lower(batch["text"][row_slice]))
                lengths = words.per_text(words.starts)
                chunks.append(
                    (np.array(batch["doc_id"][row_slice]), lengths, words.hashes())
                )
                size += len(lengths) + len(words.starts)
                if size >= block_words:
                    yield _pack_block(chunks)
                    chunks, size = [], 0
        if chunks:
            yield _pack_block(chunks)

    valid_docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="doc_id")
    return valid_docs.mapInArrow(pack_batches, _BLOCKS_SCHEMA)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte, storing the few that overflow in a separate column."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_SENTINEL)
    return {
        "small_counts": to_binary(
            np.minimum(counts, _LARGE_COUNT_SENTINEL).astype(np.uint8), offsets
        ),
        "large_counts": to_binary(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["small_counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_SENTINEL] = from_binary(
        table["large_counts"], np.int64
    )[0]
    return counts


def _split_into_runs(
    sender: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    """Partition sorted keys and their counts by the leading ``bits`` bits, with one row per partition."""
    partitions = (keys >> (64 - bits)).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(partitions))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int64),
            "partition": partitions[starts],
            **_pack_counts(counts, offsets),
            "keys": to_binary(keys, offsets),
        }
    )


def _sum_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by key. Return the distinct keys, their totals and each input key's index among them."""
    keys, _ = from_binary(runs["keys"], np.uint64)
    counts = _unpack_counts(runs)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_new_key = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_new_key) - 1
    return (
        keys[is_new_key],
        np.add.reduceat(counts[order], np.flatnonzero(is_new_key)),
        inverse,
    )


def _build_count_responses(runs: pa.Table, totals: np.ndarray) -> pa.Table:
    _, offsets = from_binary(runs["keys"], np.uint64)
    return pa.table(
        {
            "sender": runs["sender"],
            "partition": runs["partition"],
            **_pack_counts(totals, offsets),
        }
    )


def _counts_in_key_order(responses: pa.Table) -> np.ndarray:
    return _unpack_counts(responses.sort_by("partition"))


def _regroup_runs(
    runs: DataFrame, bits: int, next_bits: int, table_bits: int
) -> tuple[GroupedData, DataFrame]:
    """Bucket runs into task-sized groups. Return the groups and their merged runs, split on ``next_bits`` bits."""

    def merge_runs(group: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_runs(group)
        return _split_into_runs(group["relay"][0].as_py(), keys, counts, next_bits)

    bucket = F.pmod(F.xxhash64("sender"), F.lit(1 << (table_bits - bits)))
    grouped_runs = runs.withColumn("relay", bucket).groupBy("relay", "partition")
    return grouped_runs, grouped_runs.applyInArrow(merge_runs, _RUNS_SCHEMA)


def _count_table_to_runs(counts: DataFrame, bits: int, max_keys: int) -> DataFrame:
    """Pack ``ngram`` and ``count`` rows into runs, using negative sender ids to distinguish them from blocks."""

    def to_runs(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        keys = rows["ngram"].to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        return _split_into_runs(
            -1 - int(keys[0] >> 1), keys[order], rows["count"].to_numpy()[order], bits
        ).to_batches()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += batch.num_rows
            if size >= max_keys:
                yield from to_runs(buffer)
                buffer, size = [], 0
        if size:
            yield from to_runs(buffer)

    return counts.select("ngram", F.col("count").cast("long")).mapInArrow(
        pack_batches, _RUNS_SCHEMA
    )


def _join_totals(
    runs: DataFrame, bits: int, table_bits: int, fan_out_bits: int
) -> DataFrame:
    """Join runs partitioned on ``bits`` leading bits to a count table with ``2**table_bits`` partitions."""

    def count_and_join(group: pa.Table) -> pa.Table:
        _, counts, inverse = _sum_runs(group)
        return _build_count_responses(group, counts[inverse])

    if bits == table_bits:
        return runs.groupBy("partition").applyInArrow(count_and_join, _TOTALS_SCHEMA)

    next_bits = min(bits + fan_out_bits, table_bits)

    def propagate_totals(group: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, inverse = _sum_runs(group)
        return _build_count_responses(group, _counts_in_key_order(responses)[inverse])

    grouped_runs, merged_runs = _regroup_runs(runs, bits, next_bits, table_bits)
    responses = store(_join_totals(merged_runs, next_bits, table_bits, fan_out_bits))
    grouped_responses = responses.withColumn(
        "coarse", F.shiftright("partition", next_bits - bits)
    ).groupBy("sender", "coarse")
    return grouped_runs.cogroup(grouped_responses).applyInArrow(
        propagate_totals, _TOTALS_SCHEMA
    )


class CountedCorpus:
    """Documents whose n-grams are counted in a ``training`` corpus, which defaults to ``docs`` itself.

    Both DataFrames need ``doc_id`` and ``text`` columns. Text is split on ASCII whitespace, and only A to Z
    are lowercased. Null text has no words. Rows with a null id are dropped, but if ``count_unnamed`` is
    set, those in ``docs`` still contribute to the counts.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: DataFrame | None = None,
        layout: Layout = Layout(),
        count_unnamed: bool = False,
    ):
        def build_blocks(df: DataFrame, is_query: bool, is_counted: bool) -> DataFrame:
            return _blocks(df, layout.block_words).withColumns(
                {"asks": F.lit(is_query), "counts": F.lit(is_counted)}
            )

        blocks = build_blocks(docs, is_query=True, is_counted=training is None)
        if training is not None:
            blocks = blocks.unionByName(
                build_blocks(training, is_query=False, is_counted=True)
            )
        if (
            count_unnamed
            and not (null_id_docs := docs.filter("doc_id IS NULL")).isEmpty()
        ):
            blocks = blocks.unionByName(
                build_blocks(
                    null_id_docs.withColumn("doc_id", F.lit(0)),
                    is_query=False,
                    is_counted=True,
                )
            )
        self.spark = docs.sparkSession
        self._blocks = store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

        word_counts = dict(self._blocks.groupBy("counts").sum("n_words").collect())
        self.counted_words = word_counts.get(True, 0)
        self._table_bits = max(
            _MIN_PARTITION_BITS,
            (sum(word_counts.values()) // layout.block_words).bit_length(),
        )
        self._block_bits = min(self._table_bits, layout.fan_out_bits)
        self._layout = layout

    def hash_ranges(self) -> list[HashRange]:
        """Split the hash space into a few equal, partition-aligned ranges, or just one for a small corpus."""
        size = 1 << (
            64
            - min(
                _MAX_RANGE_BITS,
                self._block_bits,
                self._table_bits - _MIN_PARTITION_BITS,
            )
        )
        return [
            HashRange(first, first + size - 1)
            for first in range(HashRange.first, HashRange.last, size)
        ]

    def _block_runs(
        self, blocks: DataFrame, spec: NgramSpec, hash_range: HashRange
    ) -> DataFrame:
        bits = self._block_bits

        def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys, counts = np.unique(
                        hash_range.pick(_unpack_block(row).explode(spec)[0]),
                        return_counts=True,
                    )
                    yield from _split_into_runs(
                        row["block"], keys, counts * row["counts"], bits
                    ).to_batches()

        return blocks.mapInArrow(emit_runs, _RUNS_SCHEMA)

    def count_rows(
        self, spec: NgramSpec, hash_range: HashRange = HashRange()
    ) -> DataFrame:
        """Return the ``count`` of each distinct ``ngram`` in the range, sorted by hash within each partition."""

        def to_rows(group: pa.Table) -> pa.Table:
            keys, counts, _ = _sum_runs(group)
            return pa.table({"ngram": keys.view(np.int64), "count": counts})

        runs = self._block_runs(self._blocks.filter("counts"), spec, hash_range)
        bits = self._block_bits
        while bits < self._table_bits:
            next_bits = min(bits + self._layout.fan_out_bits, self._table_bits)
            runs = _regroup_runs(runs, bits, next_bits, self._table_bits)[1]
            bits = next_bits
        return runs.groupBy("partition").applyInArrow(to_rows, "ngram long, count long")

    def _answers(self, runs: DataFrame) -> DataFrame:
        return _join_totals(
            runs, self._block_bits, self._table_bits, self._layout.fan_out_bits
        )

    def _totals(self, spec: NgramSpec, counts: DataFrame | None) -> DataFrame:
        if counts is None:
            return store(
                self._answers(self._block_runs(self._blocks, spec, HashRange()))
            )

        def look_up_range(hash_range: HashRange) -> DataFrame:
            query_runs = self._block_runs(
                self._blocks.filter("asks").withColumn("counts", F.lit(False)),
                spec,
                hash_range,
            )
            entries = counts.filter(
                (F.col("width") == spec.width)
                & F.col("ngram").between(hash_range.first, hash_range.last)
            )
            table_runs = _count_table_to_runs(
                entries, self._block_bits, self._layout.block_words
            )
            return store(
                self._answers(query_runs.unionByName(table_runs)).filter("sender >= 0")
            )

        # Unigram cardinality is low enough to process in a single pass.
        return reduce(
            DataFrame.unionByName,
            map(look_up_range, self.hash_ranges() if spec.width > 1 else [HashRange()]),
        )

    def map_tallies(
        self,
        specs: Sequence[NgramSpec],
        summarise: Callable[[DocumentBlock, Iterator[BlockCounts]], pa.Table],
        schema: str,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``summarise`` on every block with its n-gram counts for each of ``specs``, in the order given.

        Specs are counted sequentially, widest first, so only one count table is on disk at a time. If ``counts``
        is given, with columns ``ngram``, ``width`` and ``count``, corpus counts are looked up there instead.
        """

        def summarise_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = _unpack_block(blocks.to_pylist()[0])
            block_counts = (
                block.tally(
                    spec,
                    _counts_in_key_order(
                        responses.filter(pc.equal(responses["kind"], index))
                    ),
                )
                for index, spec in enumerate(specs)
            )
            return summarise(block, block_counts)

        widest_first = sorted(enumerate(specs), key=lambda item: -item[1].width)
        responses = reduce(
            DataFrame.unionByName,
            [
                self._totals(spec, counts).withColumn("kind", F.lit(index))
                for index, spec in widest_first
            ],
        )

        def compute_summaries(blocks: DataFrame) -> DataFrame:
            matched = responses.join(
                blocks.select(F.col("block").alias("sender")), "sender", "left_semi"
            )
            return (
                blocks.groupBy("block")
                .cogroup(matched.groupBy("sender"))
                .applyInArrow(summarise_block, schema)
            )

        query_blocks = self._blocks.filter("asks")
        if counts is None or len(self.hash_ranges()) == 1:
            return compute_summaries(query_blocks)
        # A supplied count table stays on disk throughout, so shuffle half the blocks at a time to limit disk usage.
        in_first_half = F.xxhash64("block") < 0
        return store(compute_summaries(query_blocks.filter(in_first_half))).unionByName(
            store(compute_summaries(query_blocks.filter(~in_first_half)))
        )
