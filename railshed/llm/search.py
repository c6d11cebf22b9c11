"""Exact k-nearest-neighbour search, pruned using the means and standard deviations of vector segments.

Over a segment of n components, the squared distance between two vectors is at least n * ((difference
of means)**2 + (difference of standard deviations)**2) (Hwang et al., 2012). These statistics preserve
each vector's norm, so their inner product is also an upper bound on that of the vectors. The bound is
applied to progressively finer segments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from railshed.llm.arrays import segment_ids, concat_ranges
from railshed.llm.dataflow import store

METRICS = ("inner_product", "squared_distance")

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
# Below this fraction of unpruned pairs, per-pair dot products are cheaper than matrix multiplication.
_SPARSE_THRESHOLD = 1 / 64
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Vectors:
    """Vectors sorted by id, with segment statistics from the coarsest level down to individual components."""

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> Vectors:
        """Build from the ``vec_id`` and ``embedding`` columns, zero-padding each vector to ``dim``."""
        table = table.sort_by("vec_id")
        flat = pc.list_flatten(table["embedding"]).to_numpy()
        lengths = pc.list_value_length(table["embedding"]).to_numpy()
        values = np.zeros((len(table), dim), flat.dtype)
        values[segment_ids(lengths), concat_ranges(0, lengths)] = flat

        floats = values.astype(np.float64)
        levels, segment_len = [floats], 4
        while segment_len <= dim:
            segments = np.pad(floats, ((0, 0), (0, -dim % segment_len))).reshape(
                len(floats), -1, segment_len
            )
            levels.insert(
                0,
                math.sqrt(segment_len)
                * np.hstack([segments.mean(axis=2), segments.std(axis=2)]),
            )
            segment_len *= 4
        return cls(
            table["vec_id"].to_numpy(), values, np.square(floats).sum(axis=1), levels
        )

    def __getitem__(self, rows: slice) -> Vectors:
        levels = [level[rows] for level in self.levels]
        return Vectors(
            self.ids[rows], self.values[rows], self.squared_norms[rows], levels
        )


def prune_candidate_pairs(
    queries: Vectors, candidates: Vectors, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose inner product upper bound reaches ``cutoffs`` at every level."""
    levels = zip(queries.levels, candidates.levels)
    for query_stats, candidate_stats in levels:
        dense_mask = query_stats @ candidate_stats.T >= cutoffs
        if np.count_nonzero(dense_mask) < _SPARSE_THRESHOLD * dense_mask.size:
            break
    rows, columns = np.nonzero(dense_mask)
    for query_stats, candidate_stats in levels:
        upper_bounds = np.einsum(
            "ij,ij->i", query_stats[rows], candidate_stats[columns]
        )
        pair_mask = (
            upper_bounds >= np.broadcast_to(cutoffs, dense_mask.shape)[rows, columns]
        )
        rows = rows[pair_mask]
        columns = columns[pair_mask]
    return rows, columns


def _top_k(
    queries: Vectors,
    candidates: Vectors,
    min_scores: np.ndarray,
    k: int,
    by_distance: bool,
    skip_own_id: bool,
) -> pa.Table:
    """Return the top ``k`` candidates per query, scanning candidates in id order.

    A candidate must reach the query's entry in ``min_scores`` and exceed its current k-th best score.
    Distances are negated internally and in ``min_scores``, so that higher is always better.
    """
    min_gain = int(np.issubdtype(queries.values.dtype, np.integer))
    max_norms = np.sqrt([queries.squared_norms.max(), candidates.squared_norms.max()])
    if (
        min_gain
        and (max_norms.sum() ** 2 if by_distance else max_norms.prod())
        * (1 + _ROUNDING_TOLERANCE)
        >= 2**63
    ):
        raise OverflowError(
            "These integer vectors can score beyond 64 bits; cast them to double"
        )
    thresholds = min_scores - min_gain
    rows = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.values.dtype)
    offset = 0
    while offset < len(candidates.ids):
        batch = candidates[
            offset : offset + min(max(offset, k + 1), _CANDIDATE_BATCH_SIZE)
        ]
        offset += len(batch.ids)
        tolerance = _ROUNDING_TOLERANCE * (
            queries.squared_norms + batch.squared_norms.max()
        )
        cutoffs = (thresholds + min_gain - tolerance)[:, None]
        if by_distance:
            cutoffs = (
                cutoffs + queries.squared_norms[:, None] + batch.squared_norms
            ) / 2

        new_rows, columns = prune_candidate_pairs(queries, batch, cutoffs)
        if skip_own_id:
            not_self = queries.ids[new_rows] != batch.ids[columns]
            new_rows = new_rows[not_self]
            columns = columns[not_self]
        left = queries.values[new_rows]
        right = batch.values[columns]
        exact_scores = (
            -np.square(left - right).sum(axis=1)
            if by_distance
            else (left * right).sum(axis=1)
        )

        rows = np.append(rows, new_rows)
        ids = np.append(ids, batch.ids[columns])
        scores = np.append(scores, exact_scores)
        # The sort is stable and ids are scanned in ascending order, so ties go to the smaller id.
        order = np.lexsort((-scores, rows))
        ranks = concat_ranges(0, np.bincount(rows))
        kth_indices = order[ranks == k - 1]
        top_indices = order[ranks < k]
        thresholds[rows[kth_indices]] = scores[kth_indices]
        rows = rows[top_indices]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": ids,
            "score": -scores if by_distance else scores,
        }
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows where both are non-null and all components are finite."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the exact ``k`` nearest candidates for each query, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, ranked by highest inner product or lowest squared
    distance, with ties broken by smaller id. If both inputs hold integers, scores are exact 64-bit integers.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate candidates are retained; queries are deduplicated by id, keeping the smallest
    vector. The result is empty if either input is empty. Integer vectors whose scores could overflow
    raise an error.

    Each task compares one query block with one candidate block, padded to their longest vector. The first
    candidate block is searched first, and its k-th best scores seed the pruning thresholds for the rest.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(
            f"metric must be one of {', '.join(METRICS)}, and k at least 1"
        )
    by_distance = metric == "squared_distance"
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        return filter_valid_vectors(df).withColumn(
            "embedding", F.col("embedding").cast(f"array<{numeric_type}>")
        )

    queries = store(
        prepare_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = store(prepare_vectors(candidates))
    n_blocks = {
        "query_block": queries.count() // query_block + 1,
        "candidate_block": candidates.count() // candidate_block + 1,
    }

    def block_id(block_col: str) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_blocks[block_col]))

    def group_by_tile(
        df: DataFrame, block_col: str, other_col: str, other_blocks: range
    ) -> GroupedData:
        other_ids = F.explode(
            F.sequence(F.lit(other_blocks.start), F.lit(other_blocks.stop - 1))
        )
        return (
            df.withColumn(block_col, block_id(block_col))
            .withColumn(other_col, other_ids)
            .groupBy(*n_blocks)
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(candidate_rows):
            return pa.table({})
        dim = max(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (query_rows, candidate_rows)
        )
        left = Vectors.of(query_rows, dim)
        right = Vectors.of(candidate_rows, dim)
        min_scores = query_rows.sort_by("vec_id")["floor"].to_numpy()
        slices = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(query_rows), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            _top_k(left[s], right, min_scores[s], k, by_distance, skip_own_id)
            for s in slices
        )

    def search_blocks(
        query_df: DataFrame, candidate_df: DataFrame, candidate_blocks: range
    ) -> DataFrame:
        tiles = group_by_tile(query_df, *n_blocks, candidate_blocks).cogroup(
            group_by_tile(
                candidate_df, *reversed(n_blocks), range(n_blocks["query_block"])
            )
        )
        return tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {numeric_type}"
        )

    is_first = block_id("candidate_block") == 0
    hits = search_blocks(
        queries.withColumn("floor", F.lit(-math.inf)),
        candidates.filter(is_first),
        range(1),
    )
    if n_blocks["candidate_block"] > 1:
        hits = store(hits)
        similarity = F.col("score").cast("double") * (-1 if by_distance else 1)
        min_score = F.when(F.count("*") == k, F.min(similarity)).alias("floor")
        thresholds = (
            hits.groupBy("query_id")
            .agg(min_score)
            .withColumnRenamed("query_id", "vec_id")
        )
        seeded = queries.join(thresholds, "vec_id", "left").fillna({"floor": -math.inf})
        hits = hits.union(
            search_blocks(
                seeded,
                candidates.filter(~is_first),
                range(1, n_blocks["candidate_block"]),
            )
        )
    rank_window = Window.partitionBy("query_id").orderBy(
        (F.asc if by_distance else F.desc)("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
