"""Build a trie of conversation prefixes to measure how much prefix caching would save.

When conversations are sorted lexicographically by turn, those sharing a prefix are contiguous. A conversation's
LCP (longest common prefix) is the number of leading turns it shares with its predecessor. A prefix of d turns
extends left and right while the LCPs are at least d, so two independent binary searches in a sparse table of
LCP minima find its interval of conversations, without a stack or a tree traversal. Every statistic for a
node and its subtree is a sum or a minimum over that interval.

The sorted conversations are partitioned into blocks, each with its own sparse table. A search that reaches a
block boundary continues in a second table, built over the first and last conversation of every block. A node
that spans blocks is summed from one partial aggregate per block, so a very common prefix does not cause skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from railshed.llm.dataflow import add_sorted_positions, store
from railshed.llm.range_minima import SparseTable
from railshed.operators.joins import broadcast_if_small

# The driver collects two values per block and broadcasts a sparse table over them; this caps it at 10 MB.
MAX_BLOCKS = 1 << 16

_NO_NEIGHBOUR = -1
_NO_SPAN = -1
_DIGEST_DIGITS = 32
_DIGESTS_AT_ONCE = 10_000
_SUMMED = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_PIECES = """
    block long, span long, parent_span long, conv_id long, depth long, parent_conv_id long, n_tokens long,
    n_convs long, n_ends long, n_children long, n_leaves long, saved_tokens long, ending array<long>
"""


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus the ``endings`` that map each conversation to its terminal node.

    A node represents the first ``depth`` turns of ``conv_id``, the smallest id among the ``n_convs``
    conversations sharing that prefix. It also has ``parent_conv_id`` (null for the root), ``n_tokens`` (tokens
    in its last turn), ``n_ends`` (conversations ending at the node) and ``n_children``. Two columns cover the
    subtree, including the node itself: ``n_leaves`` counts leaf nodes, and ``saved_tokens`` counts the tokens
    saved by encoding each node's last turn once instead of once per conversation.

    ``endings`` has a node's ``conv_id`` and ``depth``, and an ``ending`` array of the ids that end there. Long
    arrays are split into one row per ``block``, with ids in ascending order within and across blocks.
    """

    nodes: DataFrame
    endings: DataFrame


def _conversation_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Aggregate each conversation into per-turn arrays of digests (``path``) and token counts (``tokens``)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    sha256_hex = F.sha2(
        F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256
    )
    digest = F.unhex(F.left(sha256_hex, F.lit(_DIGEST_DIGITS))).alias("digest")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    steps = turns.select(
        conv_id,
        F.struct("turn", digest, F.zeroifnull(tokens).alias("tokens")).alias("step"),
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    conversations = steps.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_steps)
    return conversations.selectExpr(
        "conv_id", "steps.digest AS path", "CAST(steps.tokens AS ARRAY<LONG>) AS tokens"
    )


def _common_prefix_length(path: str, other_path: str) -> Column:
    matches = F.zip_with(path, other_path, lambda left, right: left.eqNullSafe(right))
    return F.array_position(F.array_append(matches, False), False) - 1


def _sorted_blocks(paths: DataFrame, min_block: int) -> DataFrame:
    """Sort the paths into blocks and replace each path with its ``lcp`` against the previous one."""
    ranked = add_sorted_positions(
        paths.withColumn("all", F.lit(0)), "all", ["path", "conv_id"]
    )
    size = f"greatest({min_block}, group_size DIV {MAX_BLOCKS} + 1)"
    # Replicate each block's last conversation into the next block, which needs it to compute its first LCP.
    with_overlap = ranked.withColumn(
        "block",
        F.expr(f"explode(sequence(position DIV {size}, (position + 1) DIV {size}))"),
    )
    with_previous = with_overlap.withColumn(
        "previous", F.lag("path").over(Window.partitionBy("block").orderBy("position"))
    )
    lcp = F.coalesce(
        _common_prefix_length("path", "previous"), F.lit(_NO_NEIGHBOUR)
    ).alias("lcp")
    return with_previous.filter(f"block = position DIV {size}").select(
        "block", "position", "conv_id", "tokens", lcp
    )


def _boundary_lcp_table(blocks: DataFrame) -> SparseTable:
    """Build a sparse table of LCPs over only the first and last conversation of each block."""
    block_window = Window.partitionBy("block").orderBy("position")
    next_lcp = F.coalesce(F.lead("lcp").over(block_window), F.size("tokens"))
    boundaries = (
        blocks.withColumn("within", next_lcp)
        .groupBy("block")
        .agg(F.min_by("lcp", "position"), F.min("within"))
    )
    _, inter_block_lcps, intra_block_lcps = (
        boundaries.toArrow().sort_by("block").columns
    )
    return SparseTable.of(
        np.append(
            np.column_stack([inter_block_lcps, intra_block_lcps]), _NO_NEIGHBOUR
        ).astype(np.int32)
    )


def _block_partial_nodes(block: pa.Table, boundary_table: SparseTable) -> pa.Table:
    """Compute partial aggregates for each node in a block. Partials of a cross-block node share a ``span``."""
    block = block.sort_by("position")
    block_id = block["block"][0].as_py()
    ids = block["conv_id"].to_numpy()
    lcps = np.append(block["lcp"], boundary_table.values[2 * block_id + 2])
    lengths = pc.list_value_length(block["tokens"]).to_numpy()
    turn_offsets = lengths_to_offsets(lengths)
    token_cumsum = lengths_to_offsets(pc.list_flatten(block["tokens"]).to_numpy())

    def count_prefix_tokens(rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return (
            token_cumsum[turn_offsets[rows] + np.maximum(depths, 0)]
            - token_cumsum[turn_offsets[rows]]
        )

    # A conversation's candidate prefixes range from its branching depth to its full length, so the candidate
    # immediately before a new prefix is that prefix's parent.
    min_depths = np.append(0, lcps[1:-1])
    n_candidates = lengths - min_depths + 1
    rows = segment_ids(n_candidates)
    depths = concat_ranges(min_depths, n_candidates)
    candidate_offsets = lengths_to_offsets(n_candidates)

    lcp_table = SparseTable.of(
        np.concatenate([[_NO_NEIGHBOUR], lcps[1:-1], [_NO_NEIGHBOUR]])
    )
    left_bounds = lcp_table.left_extent(rows, depths)
    right_bounds = lcp_table.right_extent(rows, depths)
    first_blocks = np.where(
        left_bounds == 0,
        boundary_table.left_extent(2 * block_id, depths) // 2,
        block_id,
    )
    last_blocks = np.where(
        right_bounds == len(ids) - 1,
        boundary_table.right_extent(2 * block_id + 1, depths) // 2,
        block_id,
    )
    spans = np.where(
        first_blocks < last_blocks, depths * MAX_BLOCKS + first_blocks, _NO_SPAN
    )
    min_ids = SparseTable.of(ids).minimum(left_bounds, right_bounds)

    # Deduplicate candidates for the same prefix: the one from the leftmost conversation represents the node.
    candidate_to_node = (
        candidate_offsets[left_bounds] + depths - min_depths[left_bounds]
    )
    is_new = depths > lcps[rows]
    n_children = np.bincount(
        candidate_to_node[np.flatnonzero(is_new & (depths > 0)) - 1],
        minlength=len(rows),
    )
    n_ends = np.bincount(
        candidate_to_node[candidate_offsets[1:] - 1], minlength=len(rows)
    )

    nodes = np.flatnonzero(left_bounds == rows)
    start = left_bounds[nodes]
    end = right_bounds[nodes] + 1
    depth = depths[nodes]
    leaf_cumsum = lengths_to_offsets(lcps[1:] < lengths)
    # Each conversation after a node's first saves the tokens shared with its predecessor, from the node's last turn on.
    shared_cumsum = lengths_to_offsets(
        count_prefix_tokens(np.arange(len(ids)), lcps[:-1])
    )
    reuse_start = start + is_new[nodes]
    ancestor_tokens = count_prefix_tokens(start, depth - 1)
    return pa.table(
        {
            "block": np.full(len(nodes), block_id),
            "span": spans[nodes],
            "parent_span": np.where(depth > 0, spans[nodes - 1], _NO_SPAN),
            "conv_id": min_ids[nodes],
            "depth": depth,
            "parent_conv_id": pa.array(min_ids[nodes - 1], mask=depth == 0),
            "n_tokens": count_prefix_tokens(start, depth) - ancestor_tokens,
            "n_convs": end - start,
            "n_ends": n_ends[nodes],
            "n_children": n_children[nodes],
            "n_leaves": leaf_cumsum[end] - leaf_cumsum[start],
            "saved_tokens": shared_cumsum[end]
            - shared_cumsum[reuse_start]
            - (end - reuse_start) * ancestor_tokens,
            "ending": pa.ListArray.from_arrays(
                lengths_to_offsets(n_ends[nodes]),
                ids[concat_ranges(start, n_ends[nodes])],
            ),
        }
    )


def _with_global_ids(partials: DataFrame) -> DataFrame:
    """Replace the block-local ids of cross-block nodes and parents with their minimum ``conv_id`` across blocks."""
    global_id = F.min("conv_id").over(Window.partitionBy("span")).alias("overall")
    id_lookup = broadcast_if_small(
        partials.filter(F.col("span") != _NO_SPAN).select("block", "span", global_id)
    )
    for span_col, id_col in (("span", "conv_id"), ("parent_span", "parent_conv_id")):
        joined = partials.join(
            id_lookup.withColumnRenamed("span", span_col), ["block", span_col], "left"
        )
        partials = joined.withColumn(id_col, F.coalesce("overall", id_col)).drop(
            "overall"
        )
    return partials


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    min_block: int = 256,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    ``tokens`` is each turn's token count and defaults to its length in code points. Turns are equal if their
    role and full text match, treating null as empty. They are compared by SHA-256 truncated to 128 bits, so no
    text is shuffled. Turns are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count
    as separate turns, and rows with a null ``conv_id`` are dropped. Every id in ``conv_ids`` also counts as a
    conversation, even if it has no turns. With no conversations, the trie is empty and has no root.

    Each task processes one block of ``min_block`` conversations, or more if needed to stay within ``MAX_BLOCKS``.
    """
    paths = _conversation_paths(
        turns, conv_ids, F.length("text") if tokens is None else tokens
    )
    blocks = store(_sorted_blocks(paths, min_block))
    boundary_table = turns.sparkSession.sparkContext.broadcast(
        _boundary_lcp_table(blocks)
    )
    local_partials = blocks.groupBy("block").applyInArrow(
        lambda block: _block_partial_nodes(block, boundary_table.value), _PIECES
    )
    partials = _with_global_ids(store(local_partials))

    node_cols = ["conv_id", "depth", "parent_conv_id", "n_tokens"]
    is_cross_block = F.col("span") != _NO_SPAN
    merged_nodes = (
        partials.filter(is_cross_block)
        .groupBy(*node_cols)
        .agg(*[F.sum(name).alias(name) for name in _SUMMED])
    )
    return PrefixTrie(
        nodes=partials.filter(~is_cross_block)
        .select(*node_cols, *_SUMMED)
        .unionByName(merged_nodes),
        endings=partials.filter("n_ends > 0").select(
            "conv_id", "depth", "block", "ending"
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hash of the sorted, comma-separated ids that end at that node.

    Partial SHA-256 hashes cannot be merged, so each node's id chunks are streamed through one hasher in order.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (conv_id, depth), node_chunks in groupby(
            chunks, lambda chunk: (chunk["conv_id"], chunk["depth"])
        ):
            hasher = hashlib.sha256(next(node_chunks)["ids"])
            for chunk in node_chunks:
                hasher.update(b"," + chunk["ids"])
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    def hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows)
            for rows in batched(iter_digests(batches), _DIGESTS_AT_ONCE)
        )

    node_key = ["conv_id", "depth"]
    serialized_ids = (
        F.array_join(F.col("ending").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    id_lists = (
        trie.endings.repartition(*node_key)
        .sortWithinPartitions(*node_key, "block")
        .select(*node_key, serialized_ids)
    )
    digests = id_lists.mapInArrow(
        hash_id_lists, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
