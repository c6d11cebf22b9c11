"""Ridership by census tract, and census data coverage of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.aggregates import sum_or_zero
from railshed.operators.hourly import aggregate_by_position
from railshed.operators.tracts import locate_tract
from railshed.schemas import BOARDINGS_COLUMN, INDICATORS, NO_ESTIMATE_SENTINEL
from railshed.session import materialize


def compute_tract_daily_boardings(
    hourly_feed: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Aggregate the hourly feed by tract and day; rows outside every tract get a null ``geoid``.

    The feed is pre-aggregated to one row per complex, position and day before the spatial join.
    """
    position_totals = materialize(
        aggregate_by_position(hourly_feed, "station_complex_id").drop("first_time")
    )
    return (
        locate_tract(position_totals, tracts)
        .groupBy("geoid", "service_date")
        .agg(
            F.sum("ridership").alias("ridership"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct("station_complex_id").alias("complex_count"),
        )
    )


def compute_boardings_per_resident(
    stations: DataFrame, tracts: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute daily boardings per resident for every tract, including those without stations.

    Within a tract, stations are deduplicated by agency and name, keeping the highest average boardings.
    """
    tract_totals = (
        locate_tract(stations, tracts)
        .filter("geoid IS NOT NULL")
        .groupBy("geoid", "agency", "station")
        .agg(F.max(BOARDINGS_COLUMN).alias(BOARDINGS_COLUMN))
        .groupBy("geoid")
        .agg(
            F.count("*").alias("station_count"),
            sum_or_zero(BOARDINGS_COLUMN).alias("boardings_per_day"),
        )
    )
    return (
        tracts.select("geoid")
        .join(tract_totals, "geoid", "left")
        .fillna(0)
        .join(population, "geoid", "left")
        .withColumn(
            "boardings_per_resident", F.try_divide("boardings_per_day", "population")
        )
    )


def count_census_gap_reasons(stations: DataFrame) -> DataFrame:
    """Count each agency's rows by census lookup outcome: complete, or the step that failed.

    ``stations`` must include ``geoid`` and the ``census_data`` struct.
    """
    all_indicators_valid = " AND ".join(
        f"census_data.{name} != {NO_ESTIMATE_SENTINEL}" for name in INDICATORS
    )
    reason = (
        F.when(F.isnull("latitude") | F.isnull("longitude"), "no_coordinates")
        .when(F.isnull("geoid"), "no_tract")
        .when(F.isnull("census_data"), "no_estimates")
        .when(F.expr(all_indicators_valid), "complete")
        .otherwise("missing_value")
    )
    grouped = stations.groupBy("agency", reason.alias("reason"))
    counts = grouped.agg(F.count("*").alias("station_rows"))
    agency_row_count = F.sum("station_rows").over(Window.partitionBy("agency"))
    return counts.withColumn("agency_share", F.col("station_rows") / agency_row_count)
