"""A Merkle manifest: one root hash that commits to a dataset, and an inclusion proof for every row.

Each group of rows, such as a language, has its own tree, whose root is the group's *subroot*. The
subroots are the leaves of a top-level tree, which yields the overall *root*. Digests are hex-encoded SHA-256.

A tree's leaves are split into aligned partitions, and each partition hashes its own subtree. The upper
levels are computed by a butterfly exchange. In round r, the partitions whose indices differ only in digit r
(in base ``fanout``) exchange their current subtree roots, and each of them hashes their common parent. After
the last round each partition holds the tree's root and all siblings on the path to it, so proofs need no
top-down pass, and no task processes more than ``fanout`` digests at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName, as_column
from railshed.llm.dataflow import (
    salted_left_join,
    add_sorted_positions,
    store,
    unwrap_row,
    wrap_row,
)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """A node has up to ``fanout`` children. ``partition_levels`` sets the partition size and affects no digest."""

    fanout: int = 8
    partition_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.partition_levels < 1:
            raise ValueError(
                "fanout must be at least 2, and partition_levels at least 1"
            )

    @property
    def partition_leaves(self) -> int:
        """The number of leaves in a full partition."""
        return self.fanout**self.partition_levels


def leaf_digest(fields: Sequence[ColumnOrName] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's ``fields``, each serialized as ``<UTF-8 byte length>:<value>``, or as ``-`` if it is null."""

    def serialize_field(field: ColumnOrName) -> Column:
        value = as_column(field).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return F.sha2(F.concat(*map(serialize_field, fields)), 256)


def _parent_digest(run: ColumnOrName) -> Column:
    return F.sha2(F.array_join(run, ""), 256)


def _proof_step(run: ColumnOrName, index: Column) -> Column:
    """Build one proof step: the siblings in ``run`` that come ``before`` and ``after`` the node at ``index``."""
    index = index.cast("int")
    return F.struct(
        F.slice(run, 1, index).alias("before"),
        F.slice(run, index + 2, F.size(run)).alias("after"),
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _build_partition_subtrees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the subtree of each ``tree`` partition: its ``members``, sibling groups (``levels``) and root ``node``."""
    members = F.array_sort(
        F.collect_list(F.struct("row", "position", "leaf")),
        lambda a, b: (a["position"] - b["position"]).cast("int"),
    )
    partition = _int_div(F.col("position"), shape.partition_leaves).alias("partition")
    subtrees = (
        add_sorted_positions(leaves, "tree", ["key", "leaf"])
        .groupBy("tree", F.col("group_size").alias("n_leaves"), partition)
        .agg(members.alias("members"))
        .withColumns(
            {
                "nodes": F.col("members.leaf"),
                "levels": F.array().cast("array<array<array<string>>>"),
            }
        )
    )
    group_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(shape.fanout))
    sibling_groups = F.transform(
        group_starts, lambda start: F.slice("nodes", start, shape.fanout)
    )
    next_level = {
        "levels": F.array_append("levels", F.col("runs")),
        "nodes": F.transform("runs", _parent_digest),
    }
    for level in range(shape.partition_levels):
        is_below_root = F.col("n_leaves") > shape.fanout**level
        subtrees = subtrees.withColumn("runs", sibling_groups).withColumns(
            _conditional_updates(is_below_root, next_level)
        )
    return store(subtrees.withColumn("node", F.col("nodes")[0]).drop("nodes", "runs"))


def _conditional_updates(
    condition: Column, updates: dict[str, Column]
) -> dict[str, Column]:
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in updates.items()
    }


def _butterfly_merge(partitions: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the tree root (``top``) and the proof path to it (``upper``) for each ``tree`` and ``partition``.

    If a tree's last subtree is incomplete, it is padded with empty partitions so that its root propagates to
    all other partitions through groups of the usual size. There are fewer padding partitions than real ones.
    """
    max_leaves = partitions.agg(F.max("n_leaves")).first()[0] or 0
    powers = (shape.fanout**digit for digit in count())
    strides = list(
        takewhile(lambda stride: stride * shape.partition_leaves < max_leaves, powers)
    )

    partition = F.col("partition")
    n_partitions = F.col("width")
    subtree_roots = partitions.select(
        "tree",
        "partition",
        "node",
        (_int_div(F.col("n_leaves") - 1, shape.partition_leaves) + 1).alias("width"),
    )
    last_stride = F.array_max(
        F.filter(F.lit([1, *strides]), lambda stride: stride < n_partitions)
    )
    padding = subtree_roots.filter(
        partition < F.pmod(-n_partitions, last_stride)
    ).withColumn("partition", partition + n_partitions)
    nodes = subtree_roots.unionByName(padding.drop("node"), allowMissingColumns=True)
    nodes = nodes.withColumn("upper", F.array().cast(_PROOF_SCHEMA))

    for stride in strides:
        index = _int_div(partition, stride) % shape.fanout
        window = Window.partitionBy("tree", partition - index * stride).orderBy(
            "partition"
        )
        siblings = F.collect_list("node").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        next_level = {
            "node": F.when(F.size("run") > 0, _parent_digest("run")),
            "upper": F.array_append("upper", _proof_step("run", index)),
        }
        nodes = nodes.withColumn("run", siblings).withColumns(
            _conditional_updates(n_partitions > stride, next_level)
        )
    return store(
        nodes.filter(partition < n_partitions).select(
            "tree", "partition", F.col("node").alias("top"), "upper"
        )
    )


def _build_proofs(
    partitions: DataFrame, upper_proofs: DataFrame, shape: TreeShape, *extra_cols: str
) -> DataFrame:
    """Return one row per leaf, with a ``proof`` covering its partition's levels followed by the upper levels."""
    leaves_per_node = F.lit(
        [shape.fanout**level for level in range(shape.partition_levels)]
    )

    def add_lower_proof(member: Column, offset: Column) -> Column:
        def build_step(sibling_groups: Column, level: Column) -> Column:
            node_index = _int_div(offset, leaves_per_node[level])
            return _proof_step(
                sibling_groups[_int_div(node_index, shape.fanout)],
                node_index % shape.fanout,
            )

        return member.withField("lower", F.transform("levels", build_step))

    # Hint a sort-merge join so Spark does not treat the partitions as small based on their row count.
    joined = partitions.hint("merge").join(upper_proofs, ["tree", "partition"])
    members = joined.select(
        F.inline(F.transform("members", add_lower_proof)), "upper", *extra_cols
    )
    return members.withColumn("proof", F.concat("lower", "upper")).drop(
        "lower", "upper"
    )


def merkle_manifest(
    leaves: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``proof`` to rows that have a ``leaf`` from :func:`leaf_digest`.

    Each group's leaves are sorted by ``key`` and the subroots by ``group``, both ascending with nulls first. Until
    one node remains, every ``fanout`` consecutive nodes (possibly fewer at the end) are hashed into a parent, so a
    single leaf is its own subroot. ``proof`` lists the siblings ``before`` and ``after`` at every level up to the root.

    Every row is a leaf, including duplicates, and ties on ``key`` are broken by digest. Existing columns with
    those four names are replaced. All others are passed through, so drop large ones first. Empty input has
    no root and returns no rows.
    """
    keyed = leaves.select(
        wrap_row(), F.struct(group).alias("tree"), F.col(key).alias("key"), "leaf"
    )
    partitions = _build_partition_subtrees(keyed, shape)
    partition_proofs = _butterfly_merge(partitions, shape)

    subroots = partition_proofs.filter("partition = 0").selectExpr(
        "tree AS row", "0 AS tree", "tree AS key", "top AS leaf"
    )
    top_tree = _build_partition_subtrees(subroots, shape)
    subroot_proofs = _build_proofs(
        top_tree, _butterfly_merge(top_tree, shape), shape, "top"
    ).selectExpr("row AS tree", "top AS root", "proof AS onward")
    upper_proofs = salted_left_join(
        partition_proofs, subroot_proofs, "tree", "partition"
    ).withColumns({"subroot": F.col("top"), "upper": F.concat("upper", "onward")})
    return unwrap_row(
        _build_proofs(partitions, upper_proofs, shape, "subroot", "root"),
        "position",
        "subroot",
        "root",
        "proof",
    )


def root_from_proof(
    leaf: ColumnOrName = "leaf", proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if both are unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(
            F.concat(step["before"], F.array(node), step["after"])
        ),
    )


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Hash all siblings in a proof, level by level and left to right, to compare proofs without transferring them."""
    return _parent_digest(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
        )
    )


def audit_rows(
    leaves: DataFrame, manifest: DataFrame, root: str, key: str = "doc_id"
) -> DataFrame:
    """Verify rows that have a ``leaf`` against a manifest, trusting only its published ``root``.

    Returns a ``status`` for each ``key`` on either side, including null: "intact" if its rows exactly match
    the verified manifest entries, "missing" if it has no rows, "unlisted" if it has no verified entry, and
    otherwise "changed", for example when a row was edited or duplicated.
    """
    verified = manifest.filter(root_from_proof() == root).select(
        key, "leaf", F.lit(1).alias("listed"), F.lit(0).alias("found")
    )
    combined = verified.union(leaves.select(key, "leaf", F.lit(0), F.lit(1)))
    leaf_counts = combined.groupBy(key, "leaf").agg(
        F.sum("listed").alias("listed"), F.sum("found").alias("found")
    )
    status = (
        F.when(F.sum("found") == 0, "missing")
        .when(F.sum("listed") == 0, "unlisted")
        .when(F.every(F.col("listed") == F.col("found")), "intact")
        .otherwise("changed")
    )
    return leaf_counts.groupBy(key).agg(status.alias("status"))
