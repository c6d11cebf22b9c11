"""Tests for stop clustering, checked against a brute-force pairwise search."""

import random

import numpy as np
import pytest

from railshed.operators.clusters import cluster_stops
from railshed.plans import stops
from tests.helpers import NAN, assert_rows, make_df, read_table_rows

DEGREES_PER_METRE = 1 / 111_195


def brute_force_clusters(rows):
    ids = np.array([row[0] for row in rows])
    degrees = np.array([row[1:] for row in rows], dtype=float)
    degrees[~(np.abs(degrees) <= [90, 180]).all(axis=1)] = np.nan
    lat, lon = np.radians(degrees).T
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    haversine = np.minimum(np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term, 1)
    adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 100

    unvisited = set(range(len(rows)))
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = unvisited.intersection(
                np.flatnonzero(adjacency[member]).tolist()
            )
            unvisited -= neighbours
            members.extend(neighbours)
        yield from [
            (int(ids[m]), int(ids[members].min()), len(members)) for m in members
        ]


def assert_clusters_match_reference(spark, points, **options):
    ids = random.Random(0).sample(range(-500, 100_000), len(points))
    rows = [(stop_seq, *point) for stop_seq, point in zip(ids, points)]
    stops_df = make_df(
        spark, "stop_seq bigint, latitude double, longitude double", rows
    )
    clustered_df = cluster_stops(stops_df, **options).select(
        "stop_seq", "cluster_id", "cluster_size"
    )
    assert_rows(clustered_df, brute_force_clusters(rows))


def test_handles_poles_antimeridian_and_invalid_coordinates(spark):
    points = [
        (90.0, 0.0),
        (90.0, 120.0),
        (89.9996, -60.0),
        (10.0, 179.9997),
        (10.0, -179.9997),
    ]
    points += [(0.0, 0.0)] * 3 + [(-0.0, 0.0), (None, 1.0), (None, 1.0), (NAN, 1.0)]
    assert_clusters_match_reference(spark, points + [(95.0, 0.0)] * 2)


def test_chain_spanning_many_tiles_splits_only_at_gap(spark):
    offsets_m = [99.9 * step + (0.2 if step > 900 else 0) for step in range(-600, 1200)]
    assert_clusters_match_reference(
        spark, [(offset * DEGREES_PER_METRE, 17.0) for offset in offsets_m]
    )


@pytest.mark.parametrize("max_comparisons", [1024, 4])
def test_dense_groups_merge_only_within_distance_threshold(spark, max_comparisons):
    rng = random.Random(5)
    points = []
    for group in range(16):
        north, east = group % 4 * 138, group // 4 * 138
        for _ in range(100):
            angle = rng.uniform(0, 2 * np.pi)
            radius = 20 * rng.random() ** 0.2
            offsets_m = (north + radius * np.sin(angle), east + radius * np.cos(angle))
            points.append(tuple(float(m * DEGREES_PER_METRE) for m in offsets_m))
    assert_clusters_match_reference(spark, points, max_comparisons=max_comparisons)


def test_stop_clusters_job_matches_brute_force(spark, data_dir):
    rows = [
        (r["stop_seq"], r["stop_lat"], r["stop_lon"])
        for r in read_table_rows(data_dir, "stops")
    ]
    assert_rows(stops.stop_clusters(spark, data_dir), brute_force_clusters(rows))
