"""Tests for nearest-neighbour search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from railshed.llm import jobs, jobs_sql, search
from railshed.llm.search import (
    METRICS,
    Vectors,
    nearest_neighbours,
    prune_candidate_pairs,
)
from tests.helpers import NAN, assert_rows, make_df
from tests.llm.corpora import assert_matches_corpus_sql, with_conflicting_columns

VECTORS_SCHEMA_TEMPLATE = "vec_id long, embedding array<{}>"


def make_vectors(matrix):
    return Vectors.of(
        pa.table({"vec_id": range(len(matrix)), "embedding": matrix.tolist()}),
        matrix.shape[1],
    )


def test_distance_lower_bound_tightens_at_each_level():
    matrix = np.random.default_rng(1).normal(size=(40, 70))
    bounds = [
        np.square(level[:, None] - level).sum(axis=2)
        for level in make_vectors(matrix).levels
    ]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) > -1e-9).all()
    np.testing.assert_allclose(
        bounds[-1], np.square(matrix[:, None] - matrix).sum(axis=2)
    )


def test_coarse_levels_prune_smooth_vectors_without_false_negatives():
    matrix = np.random.default_rng(2).normal(size=(300, 64)).cumsum(axis=1)
    vectors = make_vectors(matrix)
    products = matrix @ matrix.T
    thresholds = np.sort(products)[:, [-2]] - 1e-6
    assert (vectors.levels[1] @ vectors.levels[1].T >= thresholds).mean() < 0.05
    np.testing.assert_array_equal(
        prune_candidate_pairs(vectors, vectors, thresholds),
        np.nonzero(products >= thresholds),
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("kind", ["int", "double"])
def test_neighbours_are_exact_across_blocks_and_ties(spark, metric, kind):
    rng = np.random.default_rng(3)
    matrix = (
        rng.integers(-2, 3, (400, 18))
        if kind == "int"
        else rng.normal(size=(400, 18)).cumsum(axis=1)
    )
    matrix[::3] = matrix[0]
    vectors = make_df(
        spark, VECTORS_SCHEMA_TEMPLATE.format(kind), list(enumerate(matrix.tolist()))
    )

    expected = []
    for query in range(0, 400, 7):
        products = (matrix * matrix[query]).sum(axis=1)
        distances = np.square(matrix - matrix[query]).sum(axis=1)
        scores, sign = (
            (products.tolist(), -1)
            if metric == "inner_product"
            else (distances.tolist(), 1)
        )
        top_k = sorted(set(range(400)) - {query}, key=lambda i: (sign * scores[i], i))[
            :5
        ]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    actual = nearest_neighbours(
        vectors.filter("vec_id % 7 = 0"),
        vectors,
        5,
        metric,
        query_block=20,
        candidate_block=150,
    )
    assert_rows(actual, expected)


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    vectors = make_df(
        spark,
        VECTORS_SCHEMA_TEMPLATE.format("long"),
        [(i, [large_value, large_value, i]) for i in range(1, 40)],
    )
    assert_rows(
        nearest_neighbours(vectors.filter("vec_id = 1"), vectors, 1),
        [(1, 1, 39, 2 * large_value * large_value + 39)],
    )
    overflow_vectors = make_df(
        spark, VECTORS_SCHEMA_TEMPLATE.format("long"), [(i, [2**32]) for i in (1, 2)]
    )
    with pytest.raises(Exception, match="beyond 64 bits"):
        nearest_neighbours(overflow_vectors, overflow_vectors).collect()


def test_top_k_discards_candidates_below_threshold_from_earlier_block():
    vectors = make_vectors(np.arange(100)[:, None])
    actual = search._top_k(
        vectors[1:2],
        vectors,
        np.array([97.0]),
        k=20,
        by_distance=False,
        skip_own_id=True,
    )
    assert actual["vec_id"].to_pylist() == [99, 98, 97]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [NAN]),
        (8, [1.0, -math.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [0.0] * 100_000),
        (4, []),
        *invalid_rows,
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA_TEMPLATE.format("float"), rows)
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
    ]
    expected += [(1, 4, 4, 0.0), (2, 3, 4, 0.0)]
    assert_rows(
        nearest_neighbours(vectors.filter("vec_id NOT IN (3, 4)"), vectors), expected
    )
    assert_rows(
        nearest_neighbours(vectors.filter("vec_id = 1"), vectors, 1, skip_own_id=False),
        [(1, 1, 1, 5.0)],
    )
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        jobs.embedding_neighbours(spark, data_dir),
        data_dir,
        jobs_sql.EMBEDDING_NEIGHBOURS,
    )
