"""Tests for the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railshed.llm import jobs
from railshed.llm import prefix_trie as tries
from railshed.llm.prefix_trie import prefix_trie, with_ending_digests
from railshed.llm.range_minima import SparseTable
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations):
    """Return the expected trie node rows for {conv_id: [(role, text), ...]} by enumerating every prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = {
        node: [other for other in ids_by_prefix if other and other[:-1] == node]
        for node in ids_by_prefix
    }

    def count_tokens(node):
        return len(node[-1][1]) if node else 0

    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        ending_ids = [
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        node_fields = (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            count_tokens(node),
        )
        counts = (
            len(ids),
            len(ending_ids),
            len(children[node]),
            sum(not children[other] for other in subtree),
        )
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * count_tokens(other) for other in subtree
        )
        rows.append(
            (
                *node_fields,
                *counts,
                saved_tokens,
                hashlib.sha256(",".join(ending_ids).encode()).hexdigest(),
            )
        )
    return rows


def build_trie(spark, conversations, **options):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids = make_df(spark, "conv_id long", [(conv_id,) for conv_id in conversations])
    return prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3), conv_ids, **options
    )


def test_sparse_table_matches_linear_scan():
    rng = np.random.default_rng(1)
    for size in range(1, 70):
        values = np.concatenate([[-1], rng.integers(0, 4, size - 1), [-1]])
        table, positions, thresholds = (
            SparseTable.of(values),
            np.arange(size),
            rng.integers(0, 3, size),
        )
        below = [np.flatnonzero(values < threshold) for threshold in thresholds]
        assert list(table.left_extent(positions, thresholds)) == [
            max(b[b <= p]) for p, b in enumerate(below)
        ]
        assert list(table.right_extent(positions, thresholds)) == [
            min(b[b > p]) - 1 for p, b in enumerate(below)
        ]
        ends = rng.integers(positions, size + 1)
        assert list(table.minimum(positions, ends)) == [
            min(values[p : end + 1]) for p, end in enumerate(ends)
        ]


@pytest.mark.parametrize("min_block", [1, 2, 7, 1000])
def test_nodes_are_independent_of_block_boundaries(spark, min_block):
    rng = random.Random(2)
    turns = [("user", "Hi"), ("user", "Grüße 🚆"), ("assistant", "Hi"), ("", "")]
    ids = rng.sample(range(-50, 2000), 300)
    conversations = {
        i: rng.choices(turns, [8, 2, 1, 1], k=rng.randrange(7)) for i in ids
    }
    assert_rows(
        with_ending_digests(build_trie(spark, conversations, min_block=min_block)),
        reference_trie(conversations),
    )


def test_duplicate_conversations_are_distributed_across_bounded_number_of_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(tries, "MAX_BLOCKS", 20)
    conversations = {
        i: [("user", "Hi"), ("assistant", "Hello" if i % 3 else f"No. {i}")]
        for i in range(600)
    }
    trie = build_trie(spark, conversations, min_block=2)
    assert_rows(with_ending_digests(trie), reference_trie(conversations))
    assert_rows(
        trie.endings.agg(F.max(F.size("ending")), F.count_distinct("block")), [(31, 20)]
    )


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
        (2, 6, "a", long_text),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "a", long_text + "y"),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
        (None, 0, "a", "lost"),
    ]
    blank = ("", "")
    expected = {
        1: [blank, ("a", long_text)],
        2: [blank, ("a", long_text), ("a", long_text)],
        3: [blank, ("a", long_text + "y")],
    }
    expected |= {4: [("ab", "c")], 5: [("a", "bc")]}
    trie = prefix_trie(with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)))
    assert_rows(with_ending_digests(trie), reference_trie(expected))


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "one two"),
        (1, 0, "user", "three"),
        (2, 0, "user", "three"),
        (2, 0, "user", "one two"),
    ]
    nodes = prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows), tokens=F.size(F.split("text", " "))
    ).nodes
    assert_rows(nodes.filter("depth = 0").select("n_leaves", "saved_tokens"), [(1, 3)])


@pytest.mark.parametrize(
    "conversations", [{}, {4: [], 3: []}], ids=["none", "turnless"]
)
def test_trie_without_turns_has_at_most_a_root(spark, conversations):
    assert_rows(
        with_ending_digests(build_trie(spark, conversations)),
        reference_trie(conversations),
    )


def test_job_matches_reference_trie(spark, medium_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(medium_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows(
        jobs.conversation_prefixes(spark, medium_dir),
        [row[:-1] for row in reference_trie(conversations)],
    )
