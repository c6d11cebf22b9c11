"""Impute a tract's missing values from the tracts that share a vertex with it.

Most vertices are shared by a few tracts, which are paired directly. Hot vertices, such as placeholder positions,
are not expanded into pairs: tracts with the same hot vertices form a group (``circle``) with one neighbour list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.ordering import compute_cumulative_counts
from railshed.session import materialize

MAX_PAIRED_TRACTS = 32


class TractAdjacency(NamedTuple):
    """Tract adjacency graph. A tract's neighbours are those in ``pairs`` plus the other ``members`` of its group."""

    pairs: DataFrame
    circles: DataFrame
    members: DataFrame
    has_crowds: bool

    @classmethod
    def of(
        cls, tracts: DataFrame, max_paired: int = MAX_PAIRED_TRACTS
    ) -> TractAdjacency:
        """Build the graph of tracts whose ``rings``, holes included, share a vertex with identical ``x`` and ``y``."""
        vertex_key = ["x", "y"]
        vertices = materialize(
            tracts.select(
                "geoid", F.inline(F.flatten(F.array_compact("rings")))
            ).distinct()
        )
        hot_vertices = broadcast_if_small(
            vertices.groupBy(*vertex_key)
            .count()
            .filter(F.col("count") > max_paired)
            .drop("count")
        )
        has_hot_vertices = not hot_vertices.isEmpty()

        # A long shared border repeats the same tract set at many vertices, so deduplicate before exploding.
        sorted_geoids = F.sort_array(F.collect_list("geoid")).alias("meeting")
        tract_sets = (
            lookup(vertices, hot_vertices, vertex_key, "left_anti")
            .groupBy(*vertex_key)
            .agg(sorted_geoids)
            .select("meeting")
        )
        exploded = (
            tract_sets.filter("size(meeting) > 1")
            .distinct()
            .withColumn("geoid", F.explode("meeting"))
        )
        pairs = (
            exploded.select("geoid", F.explode("meeting").alias("neighbour"))
            .filter("geoid != neighbour")
            .distinct()
        )

        hot_rows = lookup(
            vertices if has_hot_vertices else vertices.limit(0),
            hot_vertices,
            vertex_key,
            "left_semi",
        )
        group_id = F.md5(
            F.to_json(F.sort_array(F.collect_list(F.struct(*vertex_key))))
        ).alias("circle")
        groups = hot_rows.groupBy("geoid").agg(group_id)
        group_vertices = (
            hot_rows.join(groups, "geoid").select("circle", *vertex_key).distinct()
        )
        members = (
            lookup(hot_rows, group_vertices, vertex_key, "inner")
            .selectExpr("circle", "geoid AS neighbour")
            .distinct()
        )
        pairs = pairs.join(groups, "geoid", "left").join(
            members, ["circle", "neighbour"], "left_anti"
        )
        return cls(
            materialize(pairs.select("geoid", "neighbour")),
            groups,
            members,
            has_hot_vertices,
        )

    def counts(self) -> DataFrame:
        """Return the ``neighbour_count`` of each ``geoid`` that has neighbours."""
        group_counts = self.members.groupBy("circle").agg((F.count("*") - 1).alias("n"))
        tract_counts = lookup(self.circles, group_counts, "circle").select("geoid", "n")
        combined = self.pairs.select("geoid", F.lit(1).alias("n")).unionByName(
            tract_counts
        )
        return combined.groupBy("geoid").agg(F.sum("n").alias("neighbour_count"))

    def medians(self, missing: DataFrame, known: DataFrame) -> DataFrame:
        """Return the exact ``median`` of the neighbours' known values per ``geoid`` and ``column`` in ``missing``."""
        known = known.withColumnRenamed("geoid", "neighbour")
        candidates = lookup(
            missing.join(self.pairs, "geoid"), known, ["neighbour", "column"], "inner"
        ).drop("neighbour")
        if self.has_crowds:
            candidates = candidates.unionByName(
                self._middle_of_circles(missing, known, candidates)
            )
        return candidates.groupBy("geoid", "column").agg(
            F.median("value").alias("median")
        )

    def _middle_of_circles(
        self, missing: DataFrame, known: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the middle-ranked values of each missing value's group, as additional median candidates.

        The rank range covers the furthest that the existing ``candidates`` could shift the median.
        Trimming the same number of values from both ends does not change a median.
        """
        group_key = ["circle", "column"]
        targets = missing.join(self.circles, "geoid").join(
            candidates.groupBy(missing.columns).count(), missing.columns, "left"
        )
        targets = materialize(targets.withColumn("reach", F.zeroifnull("count") + 1))
        values = materialize(
            lookup(self.members, known, "neighbour", "inner").withColumn("n", F.lit(1))
        )
        max_shifts = targets.groupBy(*group_key).agg(F.max("reach").alias("widest"))
        rank_ranges = lookup(
            compute_cumulative_counts(values, group_key, "value", "n"),
            max_shifts,
            group_key,
            "inner",
        ).selectExpr(
            *group_key,
            "value",
            "(n_total + 1) / 2 AS middle",
            "greatest(n_below + 1, ceil(middle - widest)) AS first",
            "least(n_below + n, floor(middle + widest)) AS last",
        )
        ranked = rank_ranges.filter("first <= last").withColumn(
            "place", F.explode(F.sequence("first", "last"))
        )
        return (
            lookup(targets, ranked, group_key, "inner")
            .filter("abs(place - middle) <= reach")
            .select(candidates.columns)
        )


def fill_from_neighbours(
    tracts: DataFrame,
    values: DataFrame,
    columns: Sequence[str],
    max_paired: int = MAX_PAIRED_TRACTS,
) -> DataFrame:
    """Join ``values`` to every tract and impute each null with the median of its neighbours' values.

    ``values`` has at most one row per ``geoid``. The result adds ``neighbour_count``, which includes neighbours
    without values, and ``filled_count``, the number of imputed columns. Imputed values are never used as inputs.
    """
    adjacency = TractAdjacency.of(tracts, max_paired)
    numeric_values = values.select(
        "geoid", *[F.col(name).cast("double") for name in columns]
    )
    tract_values = materialize(
        tracts.select("geoid").join(numeric_values, "geoid", "left")
    )
    unpivoted = tract_values.unpivot("geoid", list(columns), "column", "value")
    medians = adjacency.medians(
        unpivoted.filter("value IS NULL").drop("value"),
        unpivoted.filter("value IS NOT NULL"),
    )
    median_by_column = F.map_from_entries(F.collect_list(F.struct("column", "median")))
    fill_values = medians.groupBy("geoid").agg(median_by_column.alias("fills"))
    return (
        tract_values.join(adjacency.counts(), "geoid", "left")
        .join(fill_values, "geoid", "left")
        .select(
            "geoid",
            F.zeroifnull("neighbour_count").alias("neighbour_count"),
            F.zeroifnull(F.array_size(F.map_keys("fills"))).alias("filled_count"),
            *[F.coalesce(name, F.col("fills")[name]).alias(name) for name in columns],
        )
    )
