"""Estimate the population within walking distance from the exact overlap of circles and tracts.

On any east-west line, the length inside a tract is the sum of its eastern boundary's ``x`` minus
that of its western boundary. The overlap area is therefore a sum over edges: each adds or subtracts
the integral of its ``x``, clamped to the circle. That sum is an ordinary Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railshed.operators.joins import choose_join_strategy
from railshed.operators.tract_grid import TractGrid, extract_tract_edges
from railshed.operators.tracts import (
    METRES_PER_DEGREE,
    VALID_COORDINATES_SQL,
    join_by_position,
    get_distinct_positions,
    find_edges_within_radius,
)
from railshed.schemas import DOUBLE, TEXT, build_schema
from railshed.session import materialize

WALK_RADIUS_METRES = 800.0

_WEIGHTED_EDGE = build_schema(x1=DOUBLE, y1=DOUBLE, x2=DOUBLE, y2=DOUBLE, weight=DOUBLE)

# Floating-point tolerance for lengths, in degrees (about a tenth of a micrometre).
_EPSILON = 1e-12


def weighted_boundary(edges: np.ndarray) -> np.ndarray:
    """Weight one tract's edges (rows of x1, y1, x2, y2) by +1/area if eastern, -1/area if western.

    Rings have no guaranteed orientation and may touch or intersect. The tract is therefore split
    into horizontal slabs at every vertex and intersection; within a slab, edges alternate sides
    from west to east (even-odd rule). Returned edges point north and are split where they change
    sides. A zero-area tract returns no rows.
    """
    directed_edges = np.concatenate([edges, edges[:, [2, 3, 0, 1]]])
    x1, y1, x2, y2 = directed_edges[directed_edges[:, 1] < directed_edges[:, 3]].T
    slope = (x2 - x1) / (y2 - y1)
    slab_bounds = np.empty(0)
    split_ys = np.concatenate([y1, y2])
    while len(refined_bounds := np.union1d(slab_bounds, split_ys)) > len(slab_bounds):
        slab_bounds = refined_bounds
        first_slab = np.searchsorted(slab_bounds, y1)
        slab_counts = np.searchsorted(slab_bounds, y2) - first_slab
        edge_idx = np.repeat(np.arange(len(slab_counts)), slab_counts)
        slab_idx = (
            np.arange(len(edge_idx))
            - (np.cumsum(slab_counts) - slab_counts - first_slab)[edge_idx]
        )
        y_low, y_high = slab_bounds[slab_idx], slab_bounds[slab_idx + 1]
        x_low, x_high = (
            x1[edge_idx] + (y - y1[edge_idx]) * slope[edge_idx] for y in (y_low, y_high)
        )

        order = np.lexsort((x_low + x_high, slab_idx))
        gap_low = np.diff(x_low[order])
        gap_high = np.diff(x_high[order])
        intersects = (np.diff(slab_idx[order]) == 0) & (
            np.minimum(gap_low, gap_high) < -_EPSILON
        )
        fraction = gap_low[intersects] / (gap_low - gap_high)[intersects]
        split_ys = (
            y_low[order[1:][intersects]]
            + fraction * (y_high - y_low)[order[1:][intersects]]
        )
    if not len(slab_bounds):
        return np.empty((0, 5))

    side = np.ones(len(edge_idx))
    side[order[::2]] = -1
    area = np.sum(side * (y_high - y_low) * ((x_low + x_high) / 2 - x1[0]))
    if area <= _EPSILON * (slab_bounds[-1] - slab_bounds[0]):
        return np.empty((0, 5))
    ends = np.append(
        np.flatnonzero((np.diff(edge_idx) != 0) | (np.diff(side) != 0)),
        len(edge_idx) - 1,
    )
    starts = np.append(0, ends[:-1] + 1)
    weights = side[starts] / area
    return np.column_stack(
        [x_low[starts], y_low[starts], x_high[ends], y_high[ends], weights]
    )


def _add_edge_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_lists = batch["edges"]
        edges = np.column_stack(
            [field.to_numpy() for field in edge_lists.flatten().flatten()]
        )
        split_indices = np.cumsum(edge_lists.value_lengths().to_numpy())[:-1]
        boundaries = [
            weighted_boundary(tract_edges)
            for tract_edges in np.split(edges, split_indices)
        ]
        offsets = pa.array(np.cumsum([0, *map(len, boundaries)]), pa.int32())
        fields = list(np.concatenate(boundaries).T)
        weighted_edges = pa.StructArray.from_arrays(fields, _WEIGHTED_EDGE.names)
        yield pa.record_batch(
            {
                "geoid": batch["geoid"],
                "edges": pa.ListArray.from_arrays(offsets, weighted_edges),
            }
        )


def _add_overlap_terms(edges: DataFrame, radius: float) -> DataFrame:
    """Add each edge's ``overlap`` term, in square degrees, for the circle centred on ``x``, ``y``.

    Scaled to the unit circle, the edge is (px + t dx, py + t dy) for t from 0 to 1. It is within
    the circle's y range from ``t_low`` to ``t_high``, and inside the circle from ``t_in`` to ``t_out``.
    Where it is in range but outside the circle, the arc on the same side is integrated instead.
    """

    def arc_antiderivative_sql(t: str) -> str:
        clamped_y = f"least(greatest(py + {t} * dy, -1), 1)"
        return f"({clamped_y} * sqrt(1 - {clamped_y} * {clamped_y}) + asin({clamped_y})) / 2"

    def midpoint_x_sql(start: str, end: str) -> str:
        return f"(px + ({start} + {end}) / 2 * dx)"

    def arc_integral_sql(start: str, end: str) -> str:
        area = f"{arc_antiderivative_sql(end)} - {arc_antiderivative_sql(start)}"
        return f"IF({start} < {end}, sign({midpoint_x_sql(start, end)}) * ({area}), 0)"

    inside_term = f"{midpoint_x_sql('t_in', 't_out')} * (t_out - t_in) * dy"
    outside_term = (
        f"{arc_integral_sql('t_low', 't_in')} + {arc_integral_sql('t_out', 't_high')}"
    )
    return edges.selectExpr(
        "*",
        f"{radius}D / metres_east AS radius_x",
        f"{radius / METRES_PER_DEGREE}D AS radius_y",
        "(x1 - x) / radius_x AS px",
        "(y1 - y) / radius_y AS py",
        "(x2 - x1) / radius_x AS dx",
        "(y2 - y1) / radius_y AS dy",
        "dx * dx + dy * dy AS length2",
        "-(px * dx + py * dy) / length2 AS t_closest",
        "sqrt(greatest(length2 - pow(px * dy - py * dx, 2), 0)) / length2 AS t_chord",
        "greatest((-1 - py) / dy, 0) AS t_low",
        "least((1 - py) / dy, 1) AS t_high",
        "least(greatest(t_closest - t_chord, t_low), t_high) AS t_in",
        "least(greatest(t_closest + t_chord, t_low), t_high) AS t_out",
        f"({inside_term} + {outside_term}) * radius_x * radius_y AS overlap",
    )


def catchment_population(
    points: DataFrame,
    tracts: DataFrame,
    population: DataFrame,
    radius: float = WALK_RADIUS_METRES,
) -> DataFrame:
    """Return the rows with valid coordinates, adding the ``residents`` within ``radius`` metres.

    ``population`` has one row per ``geoid``. Residents are assumed to be uniformly distributed over
    their tract, and overlapping catchments count them independently.
    """
    schema = build_schema(geoid=TEXT, edges=ArrayType(_WEIGHTED_EDGE))
    grid = TractGrid.of_edges(
        materialize(extract_tract_edges(tracts).mapInArrow(_add_edge_weights, schema))
    )

    points = materialize(points.filter(VALID_COORDINATES_SQL))
    join = choose_join_strategy(points)
    edges = find_edges_within_radius(grid, get_distinct_positions(points), radius, join)
    residents = (
        _add_overlap_terms(edges, radius)
        .groupBy("x", "y", "geoid")
        .agg(F.expr("greatest(sum(weight * overlap), 0) AS share"))
        .transform(join, population, "geoid", "inner")
        .groupBy("x", "y")
        .agg(F.expr("sum(share * population) AS residents"))
    )
    return join_by_position(points, residents, join).fillna({"residents": 0.0})
