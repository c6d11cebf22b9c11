"""A grid index over tract boundaries that turns proximity searches into equi-joins.

Throughout, ``x`` is longitude and ``y`` latitude, and an edge is a struct ``(x1, y1, x2, y2)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.operators.joins import Join, lookup

CELL_DEGREES = 1 / 32
MAX_EDGES_PER_RUN = 64
GRID_CELL_KEY = ["grid_row", "grid_column"]

_EDGES_SQL = """
    CAST(flatten(transform(filter(rings, ring -> size(ring) > 1), ring -> arrays_zip(
        slice(ring.x, 1, size(ring) - 1), slice(ring.y, 1, size(ring) - 1),
        slice(ring.x, 2, size(ring) - 1), slice(ring.y, 2, size(ring) - 1))))
    AS ARRAY<STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>>)
"""

_OPPOSITE_ENDPOINT = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}


def extract_tract_edges(tracts: DataFrame) -> DataFrame:
    """Flatten each tract's closed ``rings`` into one ``edges`` array, dropping tracts without rings."""
    return tracts.filter("size(rings) > 0").select(
        "geoid", F.expr(_EDGES_SQL).alias("edges")
    )


def split_edges_into_runs(tract_edges: DataFrame, run_edges: int) -> DataFrame:
    """Split each row's ``edges`` into rows of at most ``run_edges`` edges, numbered by ``run``."""
    runs = tract_edges.selectExpr(
        "*", f"explode(sequence(0, INT((size(edges) - 1) DIV {run_edges}))) AS run"
    )
    return runs.withColumn(
        "edges", F.expr(f"slice(edges, 1 + run * {run_edges}, {run_edges})")
    )


def explode_upward_edges(rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``edges`` into rows with ``y1 <= y2``, so adjacent tracts evaluate a shared edge identically."""
    oriented_endpoints = {
        name: F.expr(f"IF(y1 <= y2, {name}, {opposite})")
        for name, opposite in _OPPOSITE_ENDPOINT.items()
    }
    return rows.select(*keep_columns, F.inline_outer("edges")).withColumns(
        oriented_endpoints
    )


def edge_bounds_sql(axis: str) -> list[str]:
    """Return SQL expressions for the minimum and maximum of ``edges`` along an axis.

    The bounds are non-nullable; otherwise the join would add a null filter that recomputes all edges.
    """
    coordinates = f"concat(edges.{axis}1, edges.{axis}2)"
    return [
        f"coalesce(array_{bound}({coordinates}), 0) AS {bound}_{axis}"
        for bound in ("min", "max")
    ]


def _cell_index_sql(coordinate: str, cell_degrees: float) -> str:
    """Return SQL for a grid cell index, clamping out-of-range coordinates to the outermost cells."""
    return f"CAST(floor(least(greatest({coordinate}, -181D), 181D) / {cell_degrees}D) AS INT)"


def explode_to_grid_cells(
    boxes: DataFrame,
    x_bounds: tuple[str, str],
    y_bounds: tuple[str, str],
    cell_degrees: float,
) -> DataFrame:
    """Explode each row into one row per ``grid_row`` and ``grid_column`` that its bounding box overlaps."""
    for name, (low, high) in {"grid_row": y_bounds, "grid_column": x_bounds}.items():
        cells_sql = f"sequence({_cell_index_sql(low, cell_degrees)}, {_cell_index_sql(high, cell_degrees)})"
        boxes = boxes.selectExpr("*", f"explode({cells_sql}) AS {name}")
    return boxes


@dataclass(frozen=True)
class TractGrid:
    """Spatial index of tract boundaries, stored as two tables.

    ``runs`` stores each boundary once, split into short runs of edges. This bounds the work per
    joined row regardless of tract complexity, so adaptive query execution, which measures bytes,
    can detect and split skewed partitions. ``cells`` has a narrow row for each grid cell that
    overlaps both a run's y range and its tract's x range.
    """

    cells: DataFrame
    runs: DataFrame
    cell_degrees: float

    @classmethod
    def of(cls, tracts: DataFrame | TractGrid) -> TractGrid:
        """Build the grid from ``geoid`` and ``rings``; an existing grid is returned unchanged."""
        return (
            tracts
            if isinstance(tracts, TractGrid)
            else cls.of_edges(extract_tract_edges(tracts))
        )

    @classmethod
    def of_edges(
        cls,
        tract_edges: DataFrame,
        cell_degrees: float = CELL_DEGREES,
        run_edges: int = MAX_EDGES_PER_RUN,
    ) -> TractGrid:
        """Build the grid from ``geoid`` and ``edges``, whose structs may have additional fields."""
        runs = split_edges_into_runs(
            tract_edges.selectExpr("*", *edge_bounds_sql("x")), run_edges
        )
        boxes = runs.selectExpr("*", *edge_bounds_sql("y")).drop("edges")
        cells = explode_to_grid_cells(
            boxes, ("min_x", "max_x"), ("min_y", "max_y"), cell_degrees
        )
        return cls(cells, runs.select("geoid", "run", "edges"), cell_degrees)

    def search(
        self,
        points: DataFrame,
        radius_x: str = "0",
        radius_y: str = "0",
        join: Join = lookup,
    ) -> DataFrame:
        """Join points ``x``, ``y`` to the edges of nearby tracts that overlap the search box's y range.

        The search radii are SQL expressions in degrees. Returns one row per point and edge, adding
        ``geoid`` and the edge's fields, oriented so that ``y1 <= y2``.
        """
        cell_degrees = self.cell_degrees
        west, east = f"x - {radius_x}", f"x + {radius_x}"
        south = f"y - {radius_y}"
        north = f"y + {radius_y}"
        boxes_overlap = f"{west} <= max_x AND {east} >= min_x AND {south} <= max_y AND {north} >= min_y"
        is_first_shared_cell = (
            f"grid_column = {_cell_index_sql(f'greatest({west}, min_x)', cell_degrees)}"
            f" AND grid_row = {_cell_index_sql(f'greatest({south}, min_y)', cell_degrees)}"
        )

        # Without the hints, Spark would estimate the size of both exploded tables from their
        # source files, and could broadcast far more data than expected.
        cell_matches = join(
            explode_to_grid_cells(points, (west, east), (south, north), cell_degrees),
            self.cells.hint("merge"),
            GRID_CELL_KEY,
            "inner",
        )
        candidate_runs = cell_matches.filter(
            f"{boxes_overlap} AND {is_first_shared_cell}"
        ).select(*points.columns, "geoid", "run")
        runs_with_edges = join(
            candidate_runs, self.runs.hint("merge"), ["geoid", "run"], "inner"
        )
        return explode_upward_edges(runs_with_edges, [*points.columns, "geoid"]).filter(
            f"y1 <= {north} AND y2 >= {south}"
        )
