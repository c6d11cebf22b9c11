"""Exact deduplication using a tree merge of sorted digest runs. Only built-in DataFrame functions are used.

Each contiguous chunk of input rows (a ``lane``) becomes a sorted run with one entry per distinct text. In
round r, lanes whose ids are equal above digit r shuffle and merge their runs, as in a binomial tree of the
configured radix. A merge keeps the highest-priority row and the copy count for each text, so it outputs
one entry per text regardless of the number of duplicates.

A plain tree merge would collect all digests in a single task. To avoid this, each round also range-partitions
the digests into as many slices as it merges lanes, so each slice has its own tree and run sizes stay bounded.

Runs are sorted by a 64-bit digest, for which collisions are expected in a large corpus. Every merge therefore
also compares byte length and SHA-256 before treating two entries as duplicates.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import bind_once
from railshed.llm.dataflow import salted_left_join, store

# monotonically_increasing_id() stores the row offset in this many low bits and the partition id in the rest.
_POSITION_BITS = 33


@dataclass(frozen=True)
class MergeTreeConfig:
    """Tuning options for the tree merge. Neither affects the result.

    Each round merges ``2**radix_bits`` runs, each with at most about ``run_entries`` entries.
    """

    radix_bits: int = 4
    run_entries: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.radix_bits <= 8 or self.run_entries < 1:
            raise ValueError(
                "radix_bits must be from 1 to 8, and run_entries at least 1"
            )


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks, vertical tabs and form feeds."""
    for character in string.whitespace:
        text = F.replace(text, F.lit(character))
    return text


def _sort_digest(text: str) -> Column:
    return F.xxhash64(text)


def _fingerprint_rows(
    docs: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Map each row to a fingerprint (``content``) and a priority (``claim``); the lowest-sorting duplicate is kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    normalised = docs.select(
        "doc_id", (-F.length(text)).alias("shortness"), normalise(text).alias("bare")
    )
    fingerprint = F.struct(
        _sort_digest("bare").alias("digest"),
        F.octet_length("bare").alias("n_bytes"),
        F.unhex(F.sha2("bare", 256)).alias("sha256"),
    )
    priority = F.struct(
        "shortness",
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("line"),
    )
    return normalised.select(fingerprint.alias("content"), priority.alias("claim"))


def _map_key_groups(
    run: Column,
    key_func: Callable[[Column], Column],
    map_func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``map_func(start, end)`` to each half-open index range of a sorted run whose entries have equal keys."""
    indices = F.sequence(F.lit(0), F.size(run))
    boundaries = F.filter(
        indices,
        lambda i: ~key_func(F.get(run, i - 1)).eqNullSafe(key_func(F.get(run, i))),
    )
    return bind_once(
        boundaries,
        lambda bounds: F.zip_with(
            F.slice(bounds, 1, F.size(bounds) - 1),
            F.slice(bounds, 2, F.size(bounds)),
            map_func,
        ),
    )


def _merge_runs(entries: Column) -> Column:
    """Merge concatenated sorted runs, keeping one entry per full content fingerprint.

    Spark sorts arrays with a merge sort that detects existing runs, so this is effectively a k-way merge.
    """

    def deduplicate(run: Column) -> Column:
        def merge_group(start: Column, end: Column) -> Column:
            indices = F.sequence(start, end - 1)
            copy_count = F.aggregate(
                indices, F.lit(0).cast("long"), lambda acc, i: acc + run[i]["copies"]
            )
            return run[start].withField("copies", copy_count)

        return _map_key_groups(run, lambda entry: entry["content"], merge_group)

    return bind_once(F.sort_array(entries), deduplicate).alias("run")


def _exchange_runs(runs: DataFrame, radix_bits: int, slice_bits: int) -> DataFrame:
    """Partition each run by the top ``slice_bits`` of its digests and merge matching slices of adjacent lanes."""
    run = F.col("run")

    def get_slice_id(entry: Column) -> Column:
        return F.shiftright(entry["content"]["digest"], 64 - slice_bits)

    def build_slice(start: Column, end: Column) -> Column:
        return F.struct(
            get_slice_id(run[start]).alias("slice"),
            F.slice(run, start + 1, end - start).alias("part"),
        )

    slices = runs.select(
        F.shiftright("lane", radix_bits).alias("lane"),
        F.inline(_map_key_groups(run, get_slice_id, build_slice)),
    )
    return slices.groupBy("lane", "slice").agg(
        _merge_runs(F.flatten(F.collect_list("part")))
    )


def _tree_merge(entries: DataFrame, config: MergeTreeConfig) -> DataFrame:
    """Merge materialised entries into a single lane whose runs contain each fingerprint exactly once."""
    partition_id = F.shiftright("claim.line", _POSITION_BITS)
    chunk_id = F.expr(f"claim.line % {1 << _POSITION_BITS} DIV {config.run_entries}")
    max_partition_id, max_chunk_id = (
        max_id or 0
        for max_id in entries.agg(F.max(partition_id), F.max(chunk_id)).first()
    )

    lane_id = partition_id * (max_chunk_id + 1) + chunk_id
    entry = F.struct("content", "claim", F.lit(1).cast("long").alias("copies"))
    runs = entries.groupBy(lane_id.alias("lane")).agg(
        _merge_runs(F.collect_list(entry))
    )
    max_lane_id = max_partition_id * (max_chunk_id + 1) + max_chunk_id
    for merged_bits in range(0, max_lane_id.bit_length(), config.radix_bits):
        runs = _exchange_runs(
            runs, config.radix_bits, slice_bits=merged_bits + config.radix_bits
        )
    return runs


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    config: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose full texts are identical after normalisation.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the hash of the normalised
    text) for every input row. Exactly one row per group is kept: the one whose original text has the most code
    points, with ties broken by smallest id, nulls last. Fully identical rows count as ordinary duplicates. Null
    text is treated as empty and so is grouped with blank texts. Other columns are ignored, and empty input
    produces an empty result.

    Texts are read once and never shuffled, regardless of length.
    """
    entries = store(_fingerprint_rows(docs, normalise))
    duplicate_entries = F.filter("run", lambda entry: entry["copies"] > 1)
    duplicate_groups = store(
        _tree_merge(entries, config)
        .select(F.inline(duplicate_entries))
        .withColumnRenamed("claim", "best")
    )
    # Hint a sort-merge join, as Spark would underestimate the size of the groups from the pre-explode run count.
    joined = salted_left_join(
        entries, duplicate_groups.hint("merge"), "content", "claim.line"
    )
    canonical = F.coalesce("best", "claim")
    return joined.select(
        "claim.doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (canonical["line"] == F.col("claim.line")).alias("kept"),
        F.lower(F.hex("content.sha256")).alias("text_sha256"),
    )
