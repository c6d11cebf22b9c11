"""Point-in-polygon and nearest-neighbour lookups of census tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.columns import quoted
from railshed.operators.joins import Join, choose_join_strategy, lookup
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.operators.tract_cover import TractCover
from railshed.operators.tract_grid import TractGrid
from railshed.session import materialize

METRES_PER_DEGREE = 111_195.0
VALID_COORDINATES_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

# Tolerance, in metres, within which two distances are treated as equal.
DISTANCE_TOLERANCE = 0.001

# Point-to-segment distance. In metres relative to the point, the edge is (px + t dx, py + t dy) for t in [0, 1].
_DISTANCE_EXPRS = [
    "(x1 - x) * metres_east AS px",
    "(x2 - x1) * metres_east AS dx",
    f"(y1 - y) * {METRES_PER_DEGREE}D AS py",
    f"(y2 - y1) * {METRES_PER_DEGREE}D AS dy",
    "least(greatest(try_divide(-(px * dx + py * dy), dx * dx + dy * dy), 0), 1) AS t_closest",
    "hypot(px + t_closest * dx, py + t_closest * dy) AS distance",
]


def get_distinct_positions(points: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinate pairs as ``x`` and ``y``."""
    return points.selectExpr("longitude AS x", "latitude AS y").dropna().distinct()


def join_by_position(points: DataFrame, results: DataFrame, join: Join) -> DataFrame:
    """Left join results computed on :func:`get_distinct_positions` back to the original rows."""
    result_columns = [name for name in results.columns if name not in ("x", "y")]
    lookup_df = results.withColumnsRenamed({"x": "longitude", "y": "latitude"})
    return join(points, lookup_df, COORDINATE_COLUMNS, "left").select(
        *map(quoted, points.columns), *result_columns
    )


def find_edges_within_radius(
    grid: TractGrid, positions: DataFrame, radius_m: float, join: Join = lookup
) -> DataFrame:
    """Find the tract edges near each position and add ``metres_east``, the metres per degree of longitude."""
    # Near a pole a few metres span every longitude, so skip positions beyond the latitude range of the tracts.
    max_abs_latitude = grid.cells.agg(
        F.max(F.greatest(F.abs("min_y"), F.abs("max_y")))
    ).scalar()
    in_range = positions.filter(
        F.abs("y") <= max_abs_latitude + radius_m / METRES_PER_DEGREE
    )
    scaled = in_range.withColumn(
        "metres_east", F.cos(F.radians("y")) * METRES_PER_DEGREE
    )
    return grid.search(
        scaled, f"{radius_m}D / metres_east", f"{radius_m / METRES_PER_DEGREE}D", join
    )


def find_containing_tracts(
    points: DataFrame, tracts: DataFrame | TractCover, join: Join
) -> DataFrame:
    """Return ``x``, ``y`` and the smallest matching ``geoid`` for each distinct position inside a tract."""
    matches = TractCover.of(tracts).containing(get_distinct_positions(points), join)
    return matches.groupBy("x", "y").agg(F.min("geoid").alias("geoid"))


def locate_tract(points: DataFrame, tracts: DataFrame | TractCover) -> DataFrame:
    """Add the ``geoid`` of the tract that contains each row's ``latitude`` and ``longitude``.

    Polygon holes are excluded, ring orientation is ignored, and a point on a shared border matches
    only one tract. If tracts overlap, the smallest geoid is used; unmatched rows get a null geoid.
    """
    join = choose_join_strategy(points)
    return join_by_position(points, find_containing_tracts(points, tracts, join), join)


def find_nearest_tract(
    points: DataFrame, tracts: DataFrame | TractGrid, max_metres: float = 1000.0
) -> DataFrame:
    """Add the ``geoid`` and ``distance_m`` of the nearest tract boundary within ``max_metres``.

    Distances use a local planar approximation around the point. Ties are broken by the smallest geoid.
    """
    positions = get_distinct_positions(points.filter(VALID_COORDINATES_SQL))
    join = choose_join_strategy(points)
    candidate_edges = find_edges_within_radius(
        TractGrid.of(tracts), positions, max_metres + DISTANCE_TOLERANCE, join
    )
    edge_distances = candidate_edges.selectExpr("*", *_DISTANCE_EXPRS)
    tract_distances = edge_distances.groupBy("x", "y", "geoid").agg(
        F.min("distance").alias("distance")
    )
    min_distance = F.col("shortest")
    nearest_tracts = (
        tract_distances.withColumn(
            "shortest", F.min("distance").over(Window.partitionBy("x", "y"))
        )
        .filter(
            (min_distance <= max_metres)
            & (F.col("distance") <= min_distance + DISTANCE_TOLERANCE)
        )
        .withColumn(
            "distance_m",
            F.when(min_distance < DISTANCE_TOLERANCE, 0.0).otherwise(min_distance),
        )
        .groupBy("x", "y")
        .agg(F.min("geoid").alias("geoid"), F.min("distance_m").alias("distance_m"))
    )
    return join_by_position(points, nearest_tracts, join)


def apply_nearest_tract_fallback(
    points: DataFrame, tracts: DataFrame, max_metres: float = 1000.0
) -> DataFrame:
    """Apply :func:`find_nearest_tract` to the rows with valid coordinates but no containing tract."""
    unmatched = (
        locate_tract(points.filter(VALID_COORDINATES_SQL), tracts)
        .filter("geoid IS NULL")
        .drop("geoid")
    )
    return find_nearest_tract(materialize(unmatched), tracts, max_metres)
