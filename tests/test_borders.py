"""Tests for imputing tract values from neighbouring tracts, checked against a brute-force pairwise comparison."""

import random
import statistics

import pytest

from railshed.operators.borders import TractAdjacency, fill_from_neighbours
from railshed.schemas import TRACTS_SCHEMA
from tests.helpers import assert_rows, make_df


def make_closed_ring(vertices):
    return [{"x": x, "y": y} for x, y in [*vertices, vertices[0]]]


def brute_force_neighbour_stats(tract_rings, values):
    tract_vertices = {
        geoid: {(v["x"], v["y"]) for ring in rings or [] for v in ring}
        for geoid, rings in tract_rings.items()
    }
    for geoid, vertices in tract_vertices.items():
        neighbours = [
            other
            for other in tract_vertices
            if other != geoid and vertices & tract_vertices[other]
        ]
        original = values.get(geoid, (None, None))
        imputed = []
        for column, value in enumerate(original):
            neighbour_values = [
                values[other][column] for other in neighbours if other in values
            ]
            neighbour_values = [x for x in neighbour_values if x is not None]
            imputed.append(
                statistics.median(neighbour_values)
                if value is None and neighbour_values
                else value
            )
        yield geoid, len(neighbours), original.count(None) - imputed.count(
            None
        ), *imputed


@pytest.mark.parametrize("max_paired", [1, 4, 1000])
def test_neighbours_and_medians_match_brute_force_for_any_skew_threshold(
    spark, max_paired
):
    rng = random.Random(1)
    vertices = [(float(x), float(y)) for x in range(14) for y in range(14)] + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (1.0, 5.0),
    ] * 9
    rings = {
        str(n): [
            make_closed_ring(rng.sample(vertices, 3)) for _ in range(rng.randrange(3))
        ]
        for n in range(150)
    }
    rings |= {
        "none": None,
        "overlap": [make_closed_ring([(-1.0, -1.0), (50.0, -1.0), (-1.0, 50.0)])],
    }
    values = {
        geoid: (
            rng.choice([None, rng.random()]),
            rng.choice([None, None, None, -1.0, 2.0, 5.0]),
        )
        for geoid in [*list(rings)[10:], "no tract"]
    }
    values_df = make_df(
        spark,
        "geoid string, a double, b double",
        [(geoid, *pair) for geoid, pair in values.items()],
    )
    filled_df = fill_from_neighbours(
        make_df(spark, TRACTS_SCHEMA, list(rings.items())),
        values_df,
        ["a", "b"],
        max_paired,
    )
    assert_rows(filled_df, brute_force_neighbour_stats(rings, values))


def test_high_degree_vertex_is_not_expanded_into_tract_pairs(spark):
    def vertex_sql(x, y):
        return f"named_struct('x', DOUBLE({x}), 'y', DOUBLE({y}))"

    ring_sql = ", ".join(
        [
            vertex_sql(0, 0),
            vertex_sql("id", 1),
            vertex_sql("id + 1", 1),
            vertex_sql(0, 0),
        ]
    )
    tracts_df = spark.range(30_000).selectExpr(
        "STRING(id) AS geoid", f"array(array({ring_sql})) AS rings", "id"
    )
    assert TractAdjacency.of(tracts_df).pairs.isEmpty()
    filled_df = fill_from_neighbours(
        tracts_df, tracts_df.selectExpr("geoid", "IF(id % 2 = 0, id, NULL) AS a"), ["a"]
    )
    assert_rows(
        filled_df.filter("filled_count = 1").groupBy("neighbour_count", "a").count(),
        [(29_999, 14_999.0, 15_000)],
    )
