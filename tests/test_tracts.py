"""Tests for the spatial joins, checked against a brute-force reference implementation."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from railshed.operators.catchments import catchment_population
from railshed.operators.tract_cover import CELLS_PER_AXIS, TractCover
from railshed.operators.tracts import (
    get_distinct_positions,
    locate_tract,
    apply_nearest_tract_fallback,
)
from railshed.plans import census, census_sql, stops_sql
from railshed.schemas import TRACTS_SCHEMA
from tests import geometry
from tests.geometry import METRES_PER_DEGREE, make_square, make_tract
from tests.helpers import NAN, assert_rows, make_df, run_sql, read_table_rows

EMPTY_GEOMETRY_TRACTS = [
    {"geoid": "0", "rings": None},
    {"geoid": "00", "rings": []},
    {"geoid": "000", "rings": [[]]},
]


def make_points_df(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return make_df(spark, "id int, longitude double, latitude double", rows)


def test_locate_tract_handles_holes_boundaries_and_missing_coordinates(spark):
    tracts = [
        make_tract("1", make_square(0, 0, 1), make_square(0.4, 0.4, 0.2)),
        make_tract("2", make_square(1, 0, 1)[::-1]),
    ]
    expected = {
        (0.2, 0.2): "1",
        (0.5, 0.5): None,
        (1.0, 0.5): "2",
        (0.0, -0.0): "1",
        (0.5, 1.0): None,
        (3.0, 3.0): None,
        (None, 0.2): None,
        (0.2, NAN): None,
        (-math.inf, 0.2): None,
        (1e300, -1e300): None,
    }
    located_df = locate_tract(
        make_points_df(spark, expected),
        make_df(spark, TRACTS_SCHEMA, tracts + EMPTY_GEOMETRY_TRACTS),
    )
    assert_rows(located_df.select("id", "geoid"), enumerate(expected.values()))


@pytest.mark.parametrize(("cell_degrees", "run_edges"), [(0.013, 64), (0.25, 2)])
def test_grid_lookup_matches_brute_force(spark, cell_degrees, run_edges):
    rng = random.Random(2)
    tracts = geometry.random_tracts(rng, 40, -0.2, -0.2, 0.3)
    points = [(rng.uniform(-0.2, 0.3), rng.uniform(-0.2, 0.3)) for _ in range(400)]
    points += [edge[:2] for tract in tracts for edge in geometry.get_edges(tract)]
    expected = [
        min(
            (tract["geoid"] for tract in tracts if geometry.contains(tract, x, y)),
            default=None,
        )
        for x, y in points
    ]
    cover = TractCover.of(
        make_df(spark, TRACTS_SCHEMA, tracts), cell_degrees, run_edges
    )
    assert_rows(
        locate_tract(make_points_df(spark, points), cover).select("id", "geoid"),
        enumerate(expected),
    )


def test_locate_tract_handles_points_and_vertices_on_cell_boundaries(spark):
    rng = random.Random(5)
    vertices = [(rng.randrange(65) / 64, rng.randrange(65) / 64) for _ in range(6)]
    zigzag = [(i / 128, i % 2 / 16) for i in range(129)]
    tract = make_tract(
        "1", [*zigzag, (1, 1), (0, 1)], make_square(0.25, 0.25, 0.25), vertices
    )
    points = [(column / 64, row / 64) for column in range(65) for row in range(65)]
    expected = ["1" if geometry.contains(tract, *point) else None for point in points]
    cover = TractCover.of(make_df(spark, TRACTS_SCHEMA, [tract]), run_edges=1)
    assert_rows(
        locate_tract(make_points_df(spark, points), cover).select("id", "geoid"),
        enumerate(expected),
    )


@pytest.mark.parametrize("radius", [0.001, 0.4])
def test_interior_points_skip_edge_checks_for_any_tract_size(spark, radius):
    angles = np.linspace(0, 2 * np.pi, 500, endpoint=False)
    circle = np.c_[np.cos(angles), np.sin(angles)] * radius
    cover = TractCover.of(make_df(spark, TRACTS_SCHEMA, [make_tract("1", circle)]))
    cell_diagonal = 2 * math.sqrt(2) / CELLS_PER_AXIS
    interior_points_df = make_points_df(
        spark,
        (circle * np.linspace(0, 1 - cell_diagonal, len(circle))[:, None]).tolist(),
    )
    assert (
        cover.classify(get_distinct_positions(interior_points_df))
        .filter("on_border")
        .isEmpty()
    )
    located_df = locate_tract(
        interior_points_df, replace(cover, runs=cover.runs.limit(0))
    )
    assert_rows(located_df.groupBy("geoid").count(), [("1", 500)])


@pytest.mark.parametrize("latitude", [40.0, 89.8])
def test_nearest_tract_matches_brute_force(spark, latitude):
    rng = random.Random(3)
    tracts = geometry.random_tracts(rng, 15, -75, latitude, 0.1)
    points = [
        (rng.uniform(-75.05, -74.8), latitude + rng.uniform(-0.03, 0.2))
        for _ in range(200)
    ]
    points.append((-70.0, latitude + 0.05))
    expected = []
    for point_id, (x, y) in enumerate(points):
        if not any(geometry.contains(tract, x, y) for tract in tracts):
            distances_m = {
                tract["geoid"]: float(geometry.distance_to_boundary(tract, x, y))
                for tract in tracts
            }
            min_distance_m = min(distances_m.values())
            geoid = min(
                geoid
                for geoid in distances_m
                if distances_m[geoid] <= min_distance_m + 0.001
            )
            nearest = (geoid, 0.0 if min_distance_m < 0.001 else min_distance_m)
            expected.append(
                (point_id, *(nearest if min_distance_m <= 1000 else (None, None)))
            )
    nearest_df = apply_nearest_tract_fallback(
        make_points_df(spark, points),
        make_df(spark, TRACTS_SCHEMA, tracts + EMPTY_GEOMETRY_TRACTS),
    )
    assert_rows(
        nearest_df.select("id", "geoid", "distance_m"), expected, tolerance=1e-6
    )


def test_nearest_tract_breaks_ties_by_smallest_geoid(spark):
    tracts_df = make_df(
        spark,
        TRACTS_SCHEMA,
        [
            make_tract("2", make_square(0, 0, 0.5)),
            make_tract("1", make_square(0.5, 0, 0.5)),
        ],
    )
    nearest_df = apply_nearest_tract_fallback(
        make_points_df(spark, [(0.5, 0.5), (0.0, 90.0), (0.5, 91.0)]), tracts_df
    )
    assert_rows(
        nearest_df.select("id", "geoid", "distance_m"), [(0, "1", 0.0), (1, None, None)]
    )


def test_catchment_population_is_area_weighted(spark):
    tracts = [
        make_tract("1", make_square(0, -0.1, 0.2)),
        make_tract("2", make_square(0, 0, 0.1), make_square(0, 0, 0.1)),
    ]
    tracts += [
        make_tract("3", [(0.1, 0), (0.101, 0.001), (0.102, 0.002)]),
        *EMPTY_GEOMETRY_TRACTS,
    ]
    population_df = make_df(
        spark,
        "geoid string, population bigint",
        [(tract["geoid"], 1000) for tract in tracts],
    )
    stations_df = make_points_df(
        spark, [(0.1, 0.0), (0.0, 0.0), (5.0, 0.0), (None, 0.0)]
    )
    catchments_df = catchment_population(
        stations_df, make_df(spark, TRACTS_SCHEMA, tracts), population_df
    )
    full_circle_residents = 1000 * math.pi * 800**2 / (0.2 * METRES_PER_DEGREE) ** 2
    assert_rows(
        catchments_df.select("id", "residents"),
        [(0, full_circle_residents), (1, full_circle_residents / 2), (2, 0.0)],
    )


def test_boundary_split_into_many_edge_runs_is_treated_as_one_polygon(spark):
    angles = np.linspace(0, 2 * np.pi, 5000, endpoint=False)
    circular_tract_df = make_df(
        spark,
        TRACTS_SCHEMA,
        [
            make_tract(
                "1", np.c_[np.cos(angles), np.sin(angles)] * 1600 / METRES_PER_DEGREE
            )
        ],
    )
    points_df = make_points_df(
        spark, [(offset_m / METRES_PER_DEGREE, 0.0) for offset_m in (0, -700, 2500)]
    )
    population_df = make_df(spark, "geoid string, population bigint", [("1", 1000)])
    catchments_df = catchment_population(
        locate_tract(points_df, circular_tract_df), circular_tract_df, population_df
    )
    assert_rows(
        catchments_df.select("geoid", "residents"),
        [("1", 250.0)] * 2 + [(None, 0.0)],
        1e-6,
    )
    assert_rows(
        apply_nearest_tract_fallback(points_df, circular_tract_df).select(
            "id", "distance_m"
        ),
        [(2, 900.0)],
    )


def scanline_population(tracts, population, x, y):
    total = 0.0
    for tract in tracts:
        edges = geometry.project_edges_to_metres(tract, x, y)
        if overlap_area := geometry.scanline_area(edges, 800):
            total += (
                max(population.get(tract["geoid"]) or 0, 0)
                * overlap_area
                / geometry.scanline_area(edges)
            )
    return total


def test_catchments_handle_self_intersecting_and_overlapping_rings(spark):
    rng = random.Random(4)
    tracts = geometry.random_tracts(rng, 25, -75, 50, 0.06)
    population = {tract["geoid"]: rng.randrange(9000) for tract in tracts}
    points = [(rng.uniform(-75, -74.9), rng.uniform(50, 50.1)) for _ in range(40)]
    catchments_df = catchment_population(
        make_points_df(spark, points),
        make_df(spark, TRACTS_SCHEMA, tracts),
        make_df(spark, "geoid string, population bigint", population.items()),
    )
    expected = {
        i: scanline_population(tracts, population, *point)
        for i, point in enumerate(points)
    }
    assert dict(catchments_df.select("id", "residents").collect()) == pytest.approx(
        expected, 1e-3, 0.1
    )


def test_station_catchments_match_scanline_reference(spark, data_dir):
    tracts = [
        tract
        for tract in read_table_rows(data_dir, "tracts")
        if geometry.get_edges(tract)
    ]
    vertices = [np.reshape(geometry.get_edges(tract), (-1, 2)) for tract in tracts]
    bbox_min = np.array([v.min(axis=0) for v in vertices])
    bbox_max = np.array([v.max(axis=0) for v in vertices])
    population = {
        row[0]: row[1] for row in run_sql(data_dir, census_sql.TRACT_PROFILE)[1]
    }
    expected = {}
    for feed, station, y, x, _ in run_sql(data_dir, stops_sql.FIRST_STOP_COORDINATES)[
        1
    ]:
        if x is not None and y is not None and abs(y) <= 90 and abs(x) <= 180:
            buffer_degrees = (
                np.array([1 / math.cos(math.radians(y)), 1]) * 900 / METRES_PER_DEGREE
            )
            candidate_indices = np.flatnonzero(
                (
                    (bbox_min - buffer_degrees <= [x, y])
                    & ([x, y] <= bbox_max + buffer_degrees)
                ).all(axis=1)
            )
            expected[feed, station] = scanline_population(
                [tracts[i] for i in candidate_indices], population, x, y
            )
    actual = {
        row[:2]: row.residents
        for row in census.catchment_population(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=2e-3, abs=1)
