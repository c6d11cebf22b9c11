"""Nearest-station search for any point on Earth, with no distance limit and no cross join.

Stations are indexed in a hierarchical grid of cubes over the unit sphere. The search descends one level at a
time, pruning the cubes that cannot contain a point's nearest station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.operators.census import compute_tract_indicators
from railshed.operators.joins import (
    MAX_BROADCAST_ROWS,
    has_at_most_n_rows,
    choose_join_strategy,
)
from railshed.operators.tracts import DISTANCE_TOLERANCE, VALID_COORDINATES_SQL
from railshed.session import materialize

EARTH_RADIUS = 6_371_000.0

# Each level divides the cube edge length by eight. At the deepest level it is under a centimetre.
_LEVEL_BITS = 3
_MAX_LEVELS = 10
_LEAF_STATIONS = 128
_AXES = "xyz"


def tract_centres(tracts: DataFrame) -> DataFrame:
    """Return the bounding box centre for each ``geoid``, with null coordinates if the tract has no vertices."""
    vertices = tracts.selectExpr("geoid", "flatten(rings) AS vertices")
    midpoint_sql = (
        "(array_min(vertices.{0}) + array_max(vertices.{0})) / 2 AS {1}".format
    )
    return vertices.selectExpr(
        "geoid", midpoint_sql("y", "latitude"), midpoint_sql("x", "longitude")
    )


def _unit_vector_exprs(prefix: str) -> list[str]:
    return [
        f"cos(radians(latitude)) * cos(radians(longitude)) AS {prefix}x",
        f"cos(radians(latitude)) * sin(radians(longitude)) AS {prefix}y",
        f"sin(radians(latitude)) AS {prefix}z",
    ]


def _vector_norm_sql(component: str) -> str:
    """Build the SQL for a Euclidean norm from a ``component`` expression with ``#`` as the axis placeholder."""
    return f"sqrt({' + '.join(f'pow({component}, 2)'.replace('#', axis) for axis in _AXES)})"


def _cube_id_sql(level: int) -> str:
    """Build the SQL for a station's cube ID at ``level``. Level 0 has the eight octants, numbered 0 to 7."""
    if level == 0:
        return "BIGINT(s_x < 0) + 2 * BIGINT(s_y < 0) + 4 * BIGINT(s_z < 0)"
    return f"xxhash64({', '.join(f'floor(s_{axis} * {1 << _LEVEL_BITS * level})' for axis in _AXES)})"


def nearest_station(points: DataFrame, stations: DataFrame, key: str) -> DataFrame:
    """Return the nearest ``agency`` and ``station``, and the great-circle ``distance_m``, per unique point ``key``.

    Stations within a millimetre of the nearest distance are tied. Ties are broken by agency, then station name,
    ascending with nulls last. Stations with invalid coordinates are ignored. Points with null coordinates are
    dropped, and the result is empty if there are no valid stations.
    """
    first_station = F.expr(
        "min(struct(agency IS NULL, agency, station IS NULL, station)) AS name"
    )
    locations = (
        stations.filter(VALID_COORDINATES_SQL)
        .groupBy("latitude", "longitude")
        .agg(first_station)
    )
    locations = materialize(locations.selectExpr("name", *_unit_vector_exprs("s_")))
    point_window = Window.partitionBy(key)

    valid_points = points.dropna(subset=["latitude", "longitude"])
    join = choose_join_strategy(valid_points)
    candidates = valid_points.selectExpr(
        key, *_unit_vector_exprs("p_"), "explode(sequence(0L, 7L)) AS parent"
    )
    for level in range(1, _MAX_LEVELS + 1):
        cubes = materialize(
            locations.selectExpr(
                "*",
                f"{_cube_id_sql(level - 1)} AS parent",
                f"{_cube_id_sql(level)} AS cube",
            )
            .groupBy("parent", "cube")
            .agg(
                F.count("*").alias("stations"),
                F.expr("min(struct(s_x, s_y, s_z)) AS member"),
                *[
                    F.expr(f"{bound}(s_{axis}) AS {bound}_{axis}")
                    for axis in _AXES
                    for bound in ("min", "max")
                ],
            )
        )
        if has_at_most_n_rows(cubes, MAX_BROADCAST_ROWS):
            expanded = candidates.join(F.broadcast(cubes), "parent")
        else:
            expanded = join(candidates, cubes, "parent", "inner")
        candidates = (
            expanded.withColumn(
                "reached",
                F.min(F.expr(_vector_norm_sql("p_# - member.s_#"))).over(point_window),
            )
            .filter(
                f"{_vector_norm_sql('greatest(min_# - p_#, p_# - max_#, 0)')}"
                f" <= reached + {2 * DISTANCE_TOLERANCE / EARTH_RADIUS}D"
            )
            .selectExpr(key, "p_x", "p_y", "p_z", "cube AS parent")
        )
        if cubes.filter(F.col("stations") > _LEAF_STATIONS).isEmpty():
            break

    distance_sql = f"{2 * EARTH_RADIUS}D * atan2({_vector_norm_sql('p_# - s_#')}, {_vector_norm_sql('p_# + s_#')})"
    return (
        join(
            candidates,
            locations.withColumn("parent", F.expr(_cube_id_sql(level))),
            "parent",
            "inner",
        )
        .withColumn("distance", F.expr(distance_sql))
        .withColumn("shortest", F.min("distance").over(point_window))
        .filter(f"distance <= shortest + {DISTANCE_TOLERANCE}")
        .groupBy(key)
        .agg(F.min("name").alias("name"), F.min("shortest").alias("shortest"))
        .withColumn(
            "distance_m", F.expr(f"IF(shortest < {DISTANCE_TOLERANCE}, 0, shortest)")
        )
        .select(key, "name.agency", "name.station", "distance_m")
    )


def station_access(tracts: DataFrame, stations: DataFrame, acs: DataFrame) -> DataFrame:
    """Return every tract with the station nearest to its centre, its population and its share without a vehicle."""
    nearest = nearest_station(materialize(tract_centres(tracts)), stations, "geoid")
    demographics = compute_tract_indicators(acs).selectExpr(
        "geoid",
        *[
            f"IF({name} >= 0, {name}, NULL) AS {name}"
            for name in ("population", "pct_no_vehicle_available")
        ],
    )
    return (
        tracts.select("geoid")
        .join(nearest, "geoid", "left")
        .join(demographics, "geoid", "left")
    )
