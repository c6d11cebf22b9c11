"""A per-tract raster index that resolves most point-in-polygon tests without checking any edges.

A coarse grid joins each point to its candidate tracts. Each tract's bounding box is divided into 16 bands of 16
cells, a few metres wide for a city block and kilometres wide for a rural tract. A cell with no nearby edge is
entirely inside or outside, as determined by the edge crossings along its band's centre line. Only points in the
remaining border cells need ray casting, against the edges that span their latitude.

Four bands form a *strip*, whose 64 cells are stored as a 64-bit mask.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.operators.joins import Join, broadcast_if_small, lookup
from railshed.operators.tract_grid import (
    CELL_DEGREES,
    GRID_CELL_KEY,
    MAX_EDGES_PER_RUN,
    edge_bounds_sql,
    split_edges_into_runs,
    explode_to_grid_cells,
    extract_tract_edges,
    explode_upward_edges,
)
from railshed.session import materialize

CELLS_PER_AXIS = 16
_BANDS_PER_STRIP = 64 // CELLS_PER_AXIS
# An edge also marks cells within this fraction of a cell, a tolerance far larger than any rounding error.
_CELL_MARGIN = 0.001
_MIN_BOX_DEGREES = 1e-6
_BBOX_COLUMNS = ["geoid", "min_x", "max_x", "min_y", "max_y"]

# Whether a ray cast east from the point crosses the edge. An odd number of crossings means the point is inside.
_RAY_CROSSES_EDGE_SQL = (
    "y1 <= y AND y < y2 AND x < x1 + try_divide((y - y1) * (x2 - x1), y2 - y1)"
)


def _cell_size_sql(axis: str) -> str:
    return (
        f"(greatest(max_{axis} - min_{axis}, {_MIN_BOX_DEGREES}D) / {CELLS_PER_AXIS})"
    )


def _to_cell_units_sql(coordinate: str, axis: str) -> str:
    return f"({coordinate} - min_{axis}) / {_cell_size_sql(axis)}"


def _cell_index_sql(position: str) -> str:
    return f"INT(least(greatest({position}, 0D), {CELLS_PER_AXIS - 1}D))"


def _build_strip_masks(runs: DataFrame) -> DataFrame:
    """Build bitmasks of the ``border`` cells, ``enclosed`` cells and edge ``runs`` for each tract ``strip``."""
    endpoints = {
        "u1": ("x1", "x"),
        "u2": ("x2", "x"),
        "v1": ("y1", "y"),
        "v2": ("y2", "y"),
    }
    edges = explode_upward_edges(runs, [*_BBOX_COLUMNS, "run"]).selectExpr(
        *_BBOX_COLUMNS,
        "run",
        *[
            f"{_to_cell_units_sql(*endpoint)} AS {name}"
            for name, endpoint in endpoints.items()
        ],
    )

    def interpolate_u_sql(v: str, horizontal_fraction: int) -> str:
        return f"u1 + (u2 - u1) * IF(v2 > v1, least(greatest(({v} - v1) / (v2 - v1), 0D), 1D), {horizontal_fraction}D)"

    bands_sql = f"sequence({_cell_index_sql(f'v1 - {_CELL_MARGIN}D')}, {_cell_index_sql(f'v2 + {_CELL_MARGIN}D')})"
    segments = edges.selectExpr("*", f"explode({bands_sql}) AS band").selectExpr(
        *_BBOX_COLUMNS,
        "run",
        "band",
        f"{interpolate_u_sql(f'band - {_CELL_MARGIN}D', 0)} AS enters",
        f"{interpolate_u_sql(f'band + 1 + {_CELL_MARGIN}D', 1)} AS leaves",
        f"IF(v1 <= band + 0.5D AND band + 0.5D < v2, INT({interpolate_u_sql('band + 0.5D', 0)} + 0.5D), 0) AS cells_west",
    )
    west_cell = _cell_index_sql(f"least(enters, leaves) - {_CELL_MARGIN}D")
    east_cell = _cell_index_sql(f"greatest(enters, leaves) + {_CELL_MARGIN}D")
    bit_offset = f"band % {_BANDS_PER_STRIP} * {CELLS_PER_AXIS}"
    return segments.groupBy(
        *_BBOX_COLUMNS, F.expr(f"band DIV {_BANDS_PER_STRIP} AS strip")
    ).agg(
        F.expr(
            f"bit_or(shiftleft(shiftleft(2L, {east_cell}) - shiftleft(1L, {west_cell}), {bit_offset})) AS border"
        ),
        F.expr(
            f"bit_xor(shiftleft(shiftleft(1L, cells_west) - 1, {bit_offset})) AS enclosed"
        ),
        F.expr("bit_or(shiftleft(1L, run % 64)) AS runs"),
        F.max("run").alias("last_run"),
    )


@dataclass(frozen=True)
class TractCover:
    """Point-in-polygon index of tracts: ``strips`` keyed by grid cell, and edges split into short ``runs``."""

    strips: DataFrame
    runs: DataFrame
    cell_degrees: float

    @classmethod
    def of(
        cls,
        tracts: DataFrame | TractCover,
        cell_degrees: float = CELL_DEGREES,
        run_edges: int = MAX_EDGES_PER_RUN,
    ) -> TractCover:
        """Build the cover from ``geoid`` and ``rings``; an existing cover is returned unchanged."""
        if isinstance(tracts, TractCover):
            return tracts
        tract_edges = extract_tract_edges(tracts)
        strips = _build_strip_masks(
            split_edges_into_runs(
                tract_edges.selectExpr(
                    "*", *edge_bounds_sql("x"), *edge_bounds_sql("y")
                ),
                run_edges,
            )
        )
        y_bounds = [
            f"min_y + (strip + {offset}D) * {_BANDS_PER_STRIP} * {_cell_size_sql('y')}"
            for offset in (-_CELL_MARGIN, 1 + _CELL_MARGIN)
        ]
        gridded_strips = explode_to_grid_cells(
            strips, ("min_x", "max_x"), tuple(y_bounds), cell_degrees
        )
        return cls(
            gridded_strips, split_edges_into_runs(tract_edges, run_edges), cell_degrees
        )

    def materialized(self) -> TractCover:
        """Materialize the cover for reuse across batches."""
        return replace(
            self, strips=materialize(self.strips), runs=materialize(self.runs)
        )

    def _in_grid(self, points: DataFrame) -> DataFrame:
        return explode_to_grid_cells(points, ("x", "x"), ("y", "y"), self.cell_degrees)

    def around(self, points: DataFrame) -> TractCover:
        """Prune the cover to the grid cells of the points ``x``, ``y``, to reduce shuffling for small batches."""
        point_cells = broadcast_if_small(
            self._in_grid(points).select(GRID_CELL_KEY).distinct()
        )
        strips = self.strips.join(point_cells, GRID_CELL_KEY, "left_semi")
        candidate_geoids = broadcast_if_small(strips.select("geoid").distinct())
        return replace(
            self,
            strips=strips,
            runs=self.runs.join(candidate_geoids, "geoid", "left_semi"),
        )

    def classify(self, points: DataFrame, join: Join = lookup) -> DataFrame:
        """Join points ``x``, ``y`` to tracts where they fall in an interior cell or a border cell (``on_border``)."""
        band, column = (
            _cell_index_sql(_to_cell_units_sql(axis, axis)) for axis in "yx"
        )
        in_strip = f"x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y AND {band} DIV {_BANDS_PER_STRIP} = strip"
        bit_index = f"{band} % {_BANDS_PER_STRIP} * {CELLS_PER_AXIS} + {column}"
        # Without the hint, Spark would estimate the size of the strips from their source files.
        candidates = join(
            self._in_grid(points), self.strips.hint("merge"), GRID_CELL_KEY, "inner"
        )
        matches = candidates.filter(
            f"{in_strip} AND getbit(border | enclosed, {bit_index}) = 1"
        )
        return matches.selectExpr(
            "x",
            "y",
            "geoid",
            "runs",
            "last_run",
            f"getbit(border, {bit_index}) = 1 AS on_border",
        )

    def containing(self, points: DataFrame, join: Join = lookup) -> DataFrame:
        """Join distinct points ``x``, ``y`` to the ``geoid`` of every tract that contains them."""
        keys = ["x", "y", "geoid"]
        # Salt interior points with a negative run number, which matches no run and spreads them across all tasks.
        explode_runs_sql = "explode(IF(on_border, sequence(0, last_run), array(-1 - pmod(hash(x, y), 1000000)))) AS run"
        candidate_runs = (
            self.classify(points, join)
            .selectExpr("*", explode_runs_sql)
            .filter("run < 0 OR getbit(runs, run & 63) = 1")
        )
        edges = explode_upward_edges(
            join(candidate_runs, self.runs.hint("merge"), ["geoid", "run"], "left"),
            [*keys, "run"],
        )
        parities = (
            edges.filter(f"run < 0 OR {_RAY_CROSSES_EDGE_SQL}")
            .groupBy(*keys)
            .agg(F.expr("bit_xor(1) = 1 AS inside"))
        )
        return parities.filter("inside").select(keys)
