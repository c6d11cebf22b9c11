"""Tests for Merkle manifests against a pure-Python reference tree built level by level."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railshed.llm import jobs
from railshed.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    audit_rows,
    root_from_proof,
    leaf_digest,
    merkle_manifest,
    proof_digest,
)
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row):
    return sha256_hex(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def nulls_first_key(value):
    return (
        (0,)
        if value is None
        else (1, value.encode() if isinstance(value, str) else value)
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's proof as a list of (left siblings, right siblings) per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, pos in zip(proofs, positions):
            siblings = groups[pos // fanout]
            proof.append((siblings[: pos % fanout], siblings[pos % fanout + 1 :]))
        nodes, positions = [sha256_hex(*siblings) for siblings in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=8):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first_key(row[2]),
            nulls_first_key(row[0]),
            reference_leaf_digest(row),
        ),
    ):
        groups[row[2]].append(row)
    trees = [
        reference_merkle_tree([reference_leaf_digest(row) for row in members], fanout)
        for members in groups.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (
            row[0],
            row[2],
            reference_leaf_digest(row),
            position,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for position, row in enumerate(members)
    ]


def make_leaves_df(spark, rows):
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .select("doc_id", "lang", leaf_digest().alias("leaf"))
        .repartition(3)
    )


@pytest.mark.parametrize(
    "shape",
    [TreeShape(2, 1), TreeShape(3, 1), TreeShape(8, 1), TreeShape(3, 2)],
    ids=str,
)
def test_proofs_match_reference_across_tree_sizes(spark, shape):
    sizes = [*range(1, 30), 63, 64, 65, 81, 82, 513]
    langs = [
        f"é{size}" if size % 2 else f"z{size}" for size in sizes for _ in range(size)
    ]
    ids = random.Random(1).sample(range(-5000, 5000), len(langs))
    rows = [
        (doc_id, "web", lang, 1, f"text {doc_id}") for doc_id, lang in zip(ids, langs)
    ]
    manifest = merkle_manifest(make_leaves_df(spark, rows), shape=shape)
    assert_rows(
        manifest.filter(root_from_proof() == F.col("root")),
        reference_manifest(rows, shape.fanout),
    )


def test_single_leaf_is_the_root_and_empty_input_returns_no_rows(spark):
    leaves = make_leaves_df(spark, [(7, None, "de", 2, "ü:")])
    leaf = sha256_hex("1:7", "-", "2:de", "1:2", "3:ü:")
    assert_rows(
        merkle_manifest(leaves).select("subroot", "root", proof_digest()),
        [(leaf, leaf, sha256_hex(""))],
    )
    assert merkle_manifest(leaves.limit(0)).collect() == []


def test_manifest_includes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None,) * 5,
        (1, "", "", 0, ""),
        (2, "a", None, 1, "x" * 3_000_000),
        (3, "a", "en", 1, "other"),
    ]
    rows += [(3, "a", "en", 1, "same")] * 20
    leaves = with_conflicting_columns(make_leaves_df(spark, rows)).withColumn(
        "tags", F.expr("map('a', 1)")
    )
    manifest = merkle_manifest(leaves, shape=TreeShape(8, 1))
    assert set(manifest.columns) == {*leaves.columns, "subroot", "root", "proof"}
    assert_rows(
        manifest.select(
            "doc_id", "lang", "leaf", "position", "subroot", "root", "proof"
        ),
        reference_manifest(rows),
    )


def test_audit_detects_changed_missing_unlisted_and_forged_rows(spark):
    rows = [(doc_id, "web", "en", 4, f"text {doc_id}") for doc_id in range(5)]
    manifest = merkle_manifest(make_leaves_df(spark, rows))
    # Simulate tampering: edit row 1, duplicate row 2, and edit both row 3 and its manifest entry.
    edited = (1, "web", "en", 4, "Text 1")
    forged = (3, "web", "en", 4, "forged")
    added = (9, "web", "en", 1, "new")
    tampered_manifest = manifest.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 3, reference_leaf_digest(forged)).otherwise(
            F.col("leaf")
        ),
    )
    tampered_leaves = make_leaves_df(
        spark, [rows[0], edited, rows[2], rows[2], forged, added]
    )
    assert_rows(
        audit_rows(tampered_leaves, tampered_manifest, manifest.first().root),
        [
            (0, "intact"),
            (1, "changed"),
            (2, "changed"),
            (3, "unlisted"),
            (4, "missing"),
            (9, "unlisted"),
        ],
    )


def test_job_matches_reference_manifest(spark, data_dir):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(jobs.document_manifest(spark, data_dir), reference_manifest(rows))
