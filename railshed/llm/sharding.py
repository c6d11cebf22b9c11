"""Size-balanced sharding that co-locates groups of rows, using Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.llm.dataflow import (
    add_shuffled_row_numbers,
    salted_left_join,
    store,
    unwrap_row,
    wrap_row,
)

# A group is heavy if its weight exceeds this fraction of the average load per cell (hash bucket) and shard.
_HEAVY_FRACTION = 1 / 8
_NO_MEMBER = -1


def karmarkar_karp(
    weights: Sequence[int],
    loads: Sequence[int],
    partitions: Sequence[int] | None = None,
) -> list[int]:
    """Assign each weight to a shard so that the shard totals, starting from ``loads``, are balanced.

    Each weight starts as its own partial partition or, if ``partitions`` is given, as one subset of the
    partial partition listed for it. The two partitions with the largest spread are repeatedly merged, pairing
    the heaviest subset of one with the lightest of the other, until one remains. Ties go by input order.
    """
    n, n_shards = len(weights), len(loads)
    # A subset is a (load, highest member index) pair. Shards are members too, indexed after the weights.
    initial_partitions = defaultdict(list)
    for member, weight in enumerate(weights):
        initial_partitions[member if partitions is None else partitions[member]].append(
            (weight, member)
        )
    heap = []
    for order, subsets in enumerate(
        [*initial_partitions.values(), list(zip(loads, range(n, n + n_shards)))]
    ):
        subsets = sorted(
            subsets + [(0, _NO_MEMBER)] * (n_shards - len(subsets)), reverse=True
        )
        heap.append((subsets[-1][0] - subsets[0][0], order, subsets))
    heapq.heapify(heap)

    parents = list(range(n + n_shards))
    while len(heap) > 1:
        (_, order, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        subsets = []
        for (load, member), (other_load, other_member) in zip(first, reversed(second)):
            lower, higher = (
                (member, other_member)
                if member < other_member
                else (other_member, member)
            )
            if lower != _NO_MEMBER:
                parents[lower] = higher
            subsets.append((load + other_load, higher))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], order, subsets))

    for member in reversed(range(n)):
        parents[member] = parents[parents[member]]
    return [shard - n for shard in parents[:n]]


def _karmarkar_karp_by_cell(
    members: DataFrame, n_cells: int, loads: list[int], cell_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each row of ``member``, ``weight`` and ``partition``.

    Partitions are bucketed into cells, and each cell runs Karmarkar-Karp against its share of ``loads``.
    The per-cell results are themselves partial partitions and are merged recursively, so that their
    imbalances cancel out.
    """

    def balance_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("member")
        cell_loads = [load // n_cells for load in loads]
        shards = karmarkar_karp(
            cell["weight"].to_pylist(), cell_loads, cell["partition"].to_pylist()
        )
        return cell.select(["member", "weight", "cell"]).append_column(
            "shard", [np.array(shards, np.int32)]
        )

    by_cell = members.withColumn("cell", F.pmod("partition", F.lit(n_cells))).groupBy(
        "cell"
    )
    assigned = by_cell.applyInArrow(
        balance_cell, "member long, weight long, cell long, shard int"
    )
    if n_cells == 1:
        return assigned.drop("cell")
    assigned = store(
        assigned.selectExpr(
            "member", "weight", "cell", f"cell * {len(loads)} + shard AS part"
        )
    )
    subsets = (
        assigned.groupBy("part", "cell")
        .sum("weight")
        .toDF("member", "partition", "weight")
    )
    shards = _karmarkar_karp_by_cell(
        subsets, n_cells * len(loads) // cell_groups + 1, loads, cell_groups
    )
    return assigned.join(shards.selectExpr("member AS part", "shard"), "part").select(
        "member", "weight", "shard"
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, cell_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each ``group`` by ``weight``, balancing hash buckets (cells) of groups in parallel.

    Groups too heavy to balance within one cell are assigned first, recursively. Each cell then starts
    from its share of the resulting shard loads, so the cells collectively offset any remaining skew.
    """
    n_groups, total_weight = groups.agg(F.count("*"), F.sum("weight")).first()
    n_cells = n_groups // cell_groups + 1
    heavy_df, loads = None, [0] * n_shards
    if n_cells > 1:
        is_heavy = F.col("weight") > _HEAVY_FRACTION * total_weight / (
            n_cells * n_shards
        )
        heavy_df = store(
            _assign_groups_to_shards(groups.filter(is_heavy), n_shards, cell_groups)
        )
        for shard, load in heavy_df.groupBy("shard").sum("weight").collect():
            loads[shard] = load
        groups = groups.filter(~is_heavy)

    members = groups.select(
        F.col("group").alias("member"), F.col("group").alias("partition"), "weight"
    )
    light_df = _karmarkar_karp_by_cell(
        members, n_cells, loads, cell_groups
    ).withColumnRenamed("member", "group")
    return light_df if heavy_df is None else light_df.unionByName(heavy_df)


def assign_balanced_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    n_shards: int = 8,
    cell_groups: int = 20_000,
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (0-based and contiguous per shard) to a DataFrame with ``doc_id``.

    Rows with the same ``group`` go to the same shard, and total ``size`` is balanced across shards as far
    as the heaviest groups allow. A null size counts as 0, and null is a valid group key. Every row gets a
    unique slot in a deterministic shuffled order, including duplicates and rows with a null id.

    Input columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Ties are
    broken by a hash of the group, and empty input returns no rows. Each task processes about
    ``cell_groups`` groups.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    # At this minimum cell size at most half of the groups can be heavy, so the recursion on them terminates.
    cell_groups = max(cell_groups, int(4 * n_shards / _HEAVY_FRACTION))
    weight = F.zeroifnull(size).cast("long").alias("weight")
    keyed = store(
        rows.select(wrap_row(), "doc_id", weight, F.xxhash64(group).alias("group"))
    )
    groups = store(keyed.groupBy("group").agg(F.sum("weight").alias("weight")))
    shards = _assign_groups_to_shards(groups, n_shards, cell_groups).select(
        "group", "shard"
    )
    sharded = store(
        salted_left_join(keyed, shards, "group", "doc_id").select(
            "row", "doc_id", "shard"
        )
    )
    return unwrap_row(
        add_shuffled_row_numbers(sharded, "shard", ["doc_id"], "slot", sharded.count()),
        "shard",
        "slot",
    )
