"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.llm.dataflow import salted_left_join, store


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a lower node or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted. Uses the alternating small-star/large-star algorithm of Kiveris et al. (2014),
    so a chain of n nodes converges in about log n iterations without much growth in the edge count.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high > low")
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        small_star = salted_left_join(edges, _min_neighbours(edges), "high", "low")
        edges = store(
            small_star.selectExpr(
                "IF(low = lowest, high, low) AS high", "lowest AS low"
            )
        )
        large_star = salted_left_join(
            edges,
            _min_neighbours(edges).withColumnRenamed("high", "low"),
            "low",
            "high",
        )
        edges = store(
            large_star.select(
                "high", F.coalesce("lowest", "low").alias("low")
            ).distinct()
        )
    return edges.toDF("node", "root")
