"""Join stop coordinates to feed stations and audit the station name matches.

A stop table has ``stop_seq`` (its file order), ``station``, ``latitude`` and ``longitude``.
Station names are matched exactly as the agencies publish them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import Names, as_name_list
from railshed.operators.columns import nans_to_null
from railshed.operators.joins import choose_join_strategy

COORDINATE_COLUMNS = ("latitude", "longitude")


def normalize_stops(stops: DataFrame) -> DataFrame:
    """Standardize a raw stop table's coordinate column names and replace NaN with null."""
    return nans_to_null(
        stops.withColumnsRenamed({"stop_lat": "latitude", "stop_lon": "longitude"})
    )


def deduplicate_stops(
    stops: DataFrame,
    order_by: str = "stop_seq",
    by: Names = "station",
    columns: Sequence[str] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Return one row per station, taking the first non-null value of each column independently.

    ``order_by`` must be unique. The result also includes its minimum and the ``stop_count``.
    """
    grouped = stops.dropna(subset=as_name_list(by)).groupBy(*as_name_list(by))
    return grouped.agg(
        *[
            F.min_by(c, F.when(F.isnotnull(c), F.col(order_by))).alias(c)
            for c in columns
        ],
        F.count("*").alias("stop_count"),
        F.min(order_by).alias(order_by),
    )


def join_stop_coordinates(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """Left join each station to all stops with the same name; unmatched stations get nulls."""
    stops = stops.select("station", "stop_seq", *COORDINATE_COLUMNS)
    # A single outer join could not split a skewed key (a name with many stops) across tasks.
    unmatched = stations.join(
        stops.select("station").distinct(), "station", "left_anti"
    )
    join = choose_join_strategy(stops)
    matched = join(stops, stations, "station", "inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def join_first_stop_coordinates(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """Left join each station to its first non-null stop coordinates, without duplicating rows."""
    coordinates = deduplicate_stops(stops).select("station", *COORDINATE_COLUMNS)
    return stations.join(coordinates, "station", "left")


def audit_station_names(feed_rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Report feed row counts, stop counts and match status per ``feed`` and ``station``."""
    keys = ["feed", "station"]
    feed_counts = (
        feed_rows.dropna(subset="station")
        .groupBy(*keys)
        .agg(F.count("*").alias("feed_rows"))
    )
    stop_counts = stops.groupBy(*keys).agg(
        F.count("*").alias("stop_rows"),
        F.least(*[F.count(name) for name in COORDINATE_COLUMNS]).alias("coordinates"),
    )
    status = (
        F.when(F.isnull("stop_rows"), "no_stop")
        .when(F.col("coordinates") == 0, "no_coordinates")
        .when(F.col("stop_rows") > 1, "several_stops")
        .otherwise("one_stop")
    )
    return feed_counts.join(stop_counts, keys, "left").select(
        *keys,
        "feed_rows",
        F.zeroifnull("stop_rows").alias("stop_rows"),
        status.alias("status"),
    )
