"""Tests for the nearest-station lookup, checked against brute-force distances."""

import numpy as np

from railshed.operators.access import EARTH_RADIUS, nearest_station
from tests.helpers import NAN, assert_rows, make_df

POINTS_SCHEMA = "id int, latitude double, longitude double"
STATIONS_SCHEMA = "agency string, station string, latitude double, longitude double"


def test_nearest_station_matches_brute_force_for_dense_and_global_points(spark):
    rng = np.random.default_rng(21)
    cluster = [41.0, -74.0] + rng.normal(0, 0.01, (2000, 2))
    stations = np.vstack(
        [cluster, [[0, 179.99], [89.99, 10]], rng.uniform(-60, 60, (20, 2))]
    )
    points = np.vstack(
        [
            cluster[:40] + 0.001,
            [[0, -179.99], [90, -170]],
            rng.uniform(-1, 1, (60, 2)) * [90, 180],
        ]
    )

    (y, x), (ys, xs) = np.radians(points).T[:, :, None], np.radians(stations).T
    haversine = (
        np.sin((ys - y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.sin((xs - x) / 2) ** 2
    )
    distances_m = 2 * EARTH_RADIUS * np.arcsin(np.sqrt(haversine))
    result_df = nearest_station(
        make_df(
            spark,
            POINTS_SCHEMA,
            [(i, *point) for i, point in enumerate(points.tolist())],
        ),
        make_df(
            spark,
            STATIONS_SCHEMA,
            [("a", str(i), *coords) for i, coords in enumerate(stations.tolist())],
        ),
        "id",
    )
    assert_rows(
        result_df,
        [
            (i, "a", str(row.argmin()), float(row.min()))
            for i, row in enumerate(distances_m)
        ],
        1e-7,
    )


def test_breaks_ties_by_agency_and_station_name_with_nulls_last(spark):
    points_df = make_df(spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, None, 0.0)])
    nearby = [
        ("b", "a", 0.0, 0.0),
        ("a", None, 0.0, 0.0),
        ("a", "z", 0.0, 5e-9),
        ("a", "y", 0.0, 2e-8),
    ]
    invalid = [("A", "a", 0.0, 360.0), ("A", "b", NAN, 0.0)]
    assert_rows(
        nearest_station(
            points_df, make_df(spark, STATIONS_SCHEMA, nearby + invalid), "id"
        ),
        [(1, "a", "z", 0.0)],
    )
    assert (
        nearest_station(
            points_df, make_df(spark, STATIONS_SCHEMA, invalid), "id"
        ).collect()
        == []
    )
