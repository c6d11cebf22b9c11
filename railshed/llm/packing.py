"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram, whose size
depends only on the capacity and not on the corpus. This yields one global plan with no wasted space at
partition boundaries. Spark then assigns the pieces of each length to that length's slots in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.dataflow import add_shuffled_row_numbers, store, unwrap_row, wrap_row

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "side_by_side",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A sequence layout repeated ``times`` times, with ``contents`` given as (length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    times: int


def _find_dominant_fill(counts: np.ndarray, free_space: int) -> tuple[int, ...] | None:
    """Return the lengths of up to two pieces that dominate all other fills of ``free_space``, or None.

    A set dominates another if the other can be split into subsets, each no longer than a corresponding piece
    of the first. Any packing can then swap the two sets without needing an extra sequence.
    """
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(counts[: free_space + 1], 3)
    )
    if not len(candidates):
        return ()
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return (longest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # No three pieces fit, so only compare pairs: each piece with the longest preceding candidate that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if (longer + shorter).max() <= longest:
        return (longest,)
    if longer[-1] == longest and shorter[-1] == shorter.max():
        return longest, int(shorter[-1])
    return None


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction until no more dominant sets are found.

    ``counts[n]`` is the number of pieces of length n, up to the capacity. Returns patterns that belong to
    an optimal packing, and the counts of the remaining pieces.
    """
    counts, capacity, fixed_patterns = counts.copy(), len(counts) - 1, []
    while True:
        n_fixed_before = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                fill_lengths = _find_dominant_fill(counts, capacity - length)
                counts[length] += 1
                if fill_lengths is None:
                    break
                # Removing pieces only eliminates alternatives, so the set stays dominant until its pieces run out.
                contents = tuple(Counter((length, *fill_lengths)).items())
                n_sequences = int(
                    min(
                        counts[piece_length] // count
                        for piece_length, count in contents
                    )
                )
                for piece_length, count in contents:
                    counts[piece_length] -= count * n_sequences
                fixed_patterns.append(PackingPattern(contents, n_sequences))
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence that fits it, updating identical sequences in bulk."""
    capacity, bins = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_index = bisect_left(bins, (length,))
            free_space, contents, n_sequences = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    (*contents, (length, per_sequence)),
                    n_filled,
                ),
            )
            if contents and n_filled < n_sequences:
                insort(bins, (free_space, contents, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return [PackingPattern(contents, n_sequences) for _, contents, n_sequences in bins]


def _build_placements(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table that assigns each (pattern, length) pair a rank range among pieces of that length."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for contents, n_sequences in patterns:
        offset = 0
        for length, count in contents:
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add zero-based, gapless ``sequence_id`` and ``offset`` columns to rows of ``doc_id``, ``piece``, ``length``.

    Small dominant sets are fixed first, and the rest is packed with best-fit decreasing. Every row gets its
    own slot, including duplicates and rows with a null id. Pieces of equal length are assigned in a
    deterministic pseudorandom order. Input columns are preserved, but any existing ``sequence_id`` or ``offset``
    is overwritten. Raises ValueError if a length is null or outside 1 to ``capacity``. Empty input yields no rows.
    """
    rows = store(
        pieces.select(wrap_row(), "doc_id", "piece", F.col("length").cast("long"))
    )
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    fixed_patterns, remaining = fix_dominant_sets(counts)
    # Safe to broadcast: each length adds only a few patterns, so the table size is bounded by the capacity.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placements(fixed_patterns + best_fit_decreasing(remaining))
        )
    )
    ranked = add_shuffled_row_numbers(
        rows, "length", ["doc_id", "piece"], "rank", int(counts.sum())
    )
    assigned = (
        ranked.join(placements, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV side_by_side AS sequence_id",
            "first_offset + (rank - first_rank) % side_by_side * length AS offset",
        )
    )
    return unwrap_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )
