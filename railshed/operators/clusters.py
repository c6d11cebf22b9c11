"""Group nearby stops into physical stations using single-linkage clustering.

Stops are projected to 3D Cartesian coordinates, which avoids special cases at the poles and the
antimeridian. Space is divided into cubic grid cells small enough that all stops in a cell are linked.
It then remains to find the linked neighbouring cells and the connected components of that graph.
The cost scales with the number of occupied cells, not the number of stop pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.operators.joins import lookup
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.operators.tracts import VALID_COORDINATES_SQL
from railshed.schemas import LONG, build_schema
from railshed.session import materialize

EARTH_RADIUS_METRES = 6_371_000.0
LINK_DISTANCE_METRES = 100.0

# Two boxes are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 1024

# The link distance in cell widths: slightly more than a cell's diagonal.
_LINK_DISTANCE_CELLS = math.sqrt(3) * (1 + 1e-9)
_AXES = ("u", "v", "w")
_CELLS_PER_BLOCK = 8
_INITIAL_TILE_CELLS = 512
_TILE_GROWTH_FACTOR = 32

_POINTS_IN_RANGE_SQL = (
    " + ".join(f"pow(a.{c} - b.{c}, 2)" for c in _AXES)
    + f" <= {_LINK_DISTANCE_CELLS**2}D"
)
_BOXES_IN_RANGE_SQL = (
    " + ".join(
        f"pow(greatest(a.min_{c} - b.max_{c}, b.min_{c} - a.max_{c}, 0), 2)"
        for c in _AXES
    )
    + f" <= {_LINK_DISTANCE_CELLS**2}D"
)


def cluster_stops(
    stops: DataFrame,
    key: str = "stop_seq",
    max_distance_metres: float = LINK_DISTANCE_METRES,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add ``cluster_id`` (the lowest ``key`` in the cluster, a bigint) and ``cluster_size``.

    Two stops are linked if their great-circle distance is at most ``max_distance_metres``, and each
    connected component is a cluster. A stop without valid coordinates forms a singleton cluster.
    """
    points = materialize(_project_to_grid(stops, key, max_distance_metres))
    cells = materialize(_compute_bounding_boxes(points, depth=0))
    labelled = cells.selectExpr("cell", "node", "stops")
    for root_mapping in _iter_component_mappings(
        _find_cell_links(points, cells, max_comparisons)
    ):
        labelled = lookup(labelled, root_mapping, "node").selectExpr(
            "cell", "coalesce(root, node) AS node", "stops"
        )
    labelled = materialize(labelled)
    sizes = labelled.groupBy("node").agg(F.sum("stops").alias("cluster_size"))
    clusters = lookup(points, lookup(labelled.drop("stops"), sizes, "node"), "cell")
    return lookup(
        stops,
        clusters.select(*COORDINATE_COLUMNS, "node", "cluster_size"),
        COORDINATE_COLUMNS,
    ).select(
        *stops.columns,
        F.coalesce("node", key).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _project_to_grid(
    stops: DataFrame, key: str, max_distance_metres: float
) -> DataFrame:
    """Project each distinct position to 3D coordinates, in cell widths, and assign its ``cell``."""
    chord = 2 * math.sin(max_distance_metres / EARTH_RADIUS_METRES / 2)
    scale = f"{_LINK_DISTANCE_CELLS / chord}D"
    return (
        stops.filter(VALID_COORDINATES_SQL)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min(key).cast("bigint").alias("first_stop"), F.count("*").alias("stops"))
        .selectExpr(
            "*",
            f"{scale} * cos(radians(latitude)) * cos(radians(longitude)) AS u",
            f"{scale} * cos(radians(latitude)) * sin(radians(longitude)) AS v",
            f"{scale} * sin(radians(latitude)) AS w",
        )
        .withColumn("cell", _box_id_at_depth(0))
    )


def _box_id_at_depth(depth: int) -> Column:
    """Return the ID of a point's box: its cell at depth 0, a quarter as wide at each further depth."""
    return F.expr(
        f"struct({', '.join(f'floor({c} * {4**depth}D) AS {c}' for c in _AXES)})"
    )


def _compute_bounding_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Aggregate each occupied box to its bounds, point count and a representative point."""
    return points.groupBy("cell", _box_id_at_depth(depth).alias("box")).agg(
        F.expr("min(first_stop) AS node"),
        F.expr("sum(stops) AS stops"),
        F.expr("count(*) AS points"),
        *[F.expr(f"min_by({c}, first_stop) AS {c}") for c in _AXES],
        *[
            F.expr(f"{bound}({c}) AS {bound}_{c}")
            for c in _AXES
            for bound in ("min", "max")
        ],
    )


def _find_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Find cell pairs ``a``, ``b`` whose bounds are within the link distance, by self-joining on grid blocks."""
    block_key = [f"block_{c}" for c in _AXES]
    left = cells.selectExpr(
        "struct(*) AS a",
        *[f"floor({c} / {_CELLS_PER_BLOCK}) AS block_{c}" for c in _AXES],
    )
    right = cells.selectExpr("struct(*) AS b")
    for c in _AXES:
        lower = f"(b.min_{c} - {_LINK_DISTANCE_CELLS}D)"
        upper = f"(b.max_{c} + {_LINK_DISTANCE_CELLS}D)"
        block_range = f"sequence(floor({lower} / {_CELLS_PER_BLOCK}), floor({upper} / {_CELLS_PER_BLOCK}))"
        right = right.selectExpr("*", f"explode({block_range}) AS block_{c}")
    pairs = left.join(right.hint("merge"), block_key).filter(
        f"a.node < b.node AND {_BOXES_IN_RANGE_SQL}"
    )
    return pairs.selectExpr(
        "a.node AS low", "b.node AS high", "a.cell AS place", "a", "b"
    )


def _expand_box_pairs(pairs: DataFrame, children: DataFrame, depth: int) -> DataFrame:
    """Replace both boxes of each pair with their ``children``: either smaller boxes or points."""
    for side in ("a", "b"):
        keyed_children = children.select(
            _box_id_at_depth(depth).alias("parent"), F.struct("*").alias(side)
        )
        parents = pairs.withColumn("parent", F.col(f"{side}.box")).drop(side)
        pairs = parents.join(keyed_children, "parent").drop("parent")
    return pairs


def _find_cell_links(
    points: DataFrame, cells: DataFrame, max_comparisons: int
) -> DataFrame:
    """Return the linked cells as nodes ``low`` and ``high``, with the first one's cell as ``place``.

    One pair of points in range is enough to link two cells. Dense unresolved boxes are subdivided,
    and most sub-box pairs pruned by their bounds, until few enough points remain to compare directly.
    """
    link_columns = ["low", "high", "place"]
    exceeds_limit = f"CAST(a.points AS DOUBLE) * b.points > {max_comparisons}"
    link_dfs = []
    pairs = _find_neighbour_cells(cells)
    for depth in count():
        pairs = materialize(pairs)
        linked = pairs.filter(_POINTS_IN_RANGE_SQL).select(*link_columns)
        unresolved = pairs.filter(f"NOT ({_POINTS_IN_RANGE_SQL})")
        point_pairs = _expand_box_pairs(
            unresolved.filter(f"NOT ({exceeds_limit})"), points, depth
        )
        link_dfs += [
            linked,
            point_pairs.filter(_POINTS_IN_RANGE_SQL).select(*link_columns),
        ]

        unresolved = unresolved.filter(exceeds_limit)
        if unresolved.isEmpty():
            return reduce(DataFrame.union, link_dfs).distinct()
        unresolved = unresolved.join(linked, ["low", "high"], "left_anti")
        pairs = _expand_box_pairs(
            unresolved, _compute_bounding_boxes(points, depth + 1), depth
        ).filter(_BOXES_IN_RANGE_SQL)


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each, the lowest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _compute_tile_roots(links: pa.Table) -> pa.Table:
    nodes, roots = find_connected_components(
        links["low"].to_numpy(), links["high"].to_numpy()
    )
    representative_cell = links["place"].take(np.zeros(len(nodes), dtype=np.int32))
    return pa.table({"node": nodes, "local_root": roots, "place": representative_cell})


def _iter_component_mappings(links: DataFrame) -> Iterator[DataFrame]:
    """Yield ``node`` to ``root`` mappings that, applied in order, label every node with its component.

    Each pass resolves the links within spatial tiles. Only clusters that cross a tile boundary carry
    over to the next pass, which uses larger tiles, so chains of any length take three or four passes.
    """
    cell_type = links.schema["place"].dataType
    schema = build_schema(node=LONG, local_root=LONG, place=cell_type)
    for level in count():
        tile_width = _INITIAL_TILE_CELLS * _TILE_GROWTH_FACTOR**level
        tile_columns = {
            f"tile_{c}": F.expr(f"floor(place.{c} / {tile_width} + 0.5)") for c in _AXES
        }
        local_roots = (
            links.withColumns(tile_columns)
            .groupBy(*tile_columns)
            .applyInArrow(_compute_tile_roots, schema)
        )
        min_root = F.min("local_root").over(Window.partitionBy("node"))
        roots = materialize(local_roots.withColumn("root", min_root))
        yield roots.select("node", "root").distinct()

        cross_tile_links = roots.filter("root != local_root")
        if cross_tile_links.isEmpty():
            return
        links = cross_tile_links.selectExpr(
            "root AS low", "local_root AS high", "place"
        )
