"""Census tract jobs: demographic indicators and spatial joins of stops and ridership to tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railshed.operators import borders, catchments, census, neighbourhoods, tracts
from railshed.operators.columns import sentinels_to_null
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.plans.inputs import read_stops
from railshed.plans.stops import first_stop_coordinates
from railshed.schemas import INDICATORS
from railshed.sources.tables import read_table


def tract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 22 demographic indicators for every census tract from its 48 raw ACS estimates."""
    return census.compute_tract_indicators(read_table(spark, data_dir, "acs"))


def fill_from_neighbour_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each tract's missing indicators with the median of its adjacent tracts."""
    indicators = sentinels_to_null(tract_profile(spark, data_dir))
    return borders.fill_from_neighbours(
        read_table(spark, data_dir, "tracts"), indicators, INDICATORS
    )


def acs_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, sentinel, zero and positive estimates per state and variable."""
    return census.audit_acs_values(read_table(spark, data_dir, "acs"))


def locate_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the census tract that contains each stop."""
    located = tracts.locate_tract(
        read_stops(spark, data_dir), read_table(spark, data_dir, "tracts")
    )
    return located.select("stop_seq", "geoid")


def attach_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stop with the indicators of its containing tract."""
    boundaries, acs = (read_table(spark, data_dir, name) for name in ("tracts", "acs"))
    return census.enrich_with_census(read_stops(spark, data_dir), boundaries, acs).drop(
        *COORDINATE_COLUMNS
    )


def nearest_tract_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest tract within 1 km for stops with no containing tract, such as those on a pier."""
    boundaries = read_table(spark, data_dir, "tracts")
    nearest_tracts = tracts.apply_nearest_tract_fallback(
        read_stops(spark, data_dir), boundaries
    )
    return nearest_tracts.select("stop_seq", "geoid", "distance_m")


def catchment_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population within 800 m of each station, across all tracts that intersect the buffer."""
    stations = first_stop_coordinates(spark, data_dir)
    boundaries = read_table(spark, data_dir, "tracts")
    population = census.get_tract_population(read_table(spark, data_dir, "acs"))
    estimates = catchments.catchment_population(stations, boundaries, population)
    return estimates.select("feed", "station", "residents")


def tract_daily_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly feed by census tract and day, using each row's own coordinates to find its tract."""
    feed, boundaries = (
        read_table(spark, data_dir, name) for name in ("feed_hourly", "tracts")
    )
    return neighbourhoods.compute_tract_daily_boardings(feed, boundaries)
