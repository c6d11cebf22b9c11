"""Station table jobs that join all agencies' boardings to census tract indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railshed.operators import access, census, neighbourhoods
from railshed.operators.columns import empty_to_null
from railshed.operators.tract_cover import TractCover
from railshed.plans.ridership import STATION_COLUMNS, combined_ridership
from railshed.session import resolve_output_dir, run_concurrently
from railshed.sources import station_table
from railshed.sources.tables import read_table

TABLE_FOLDER = "station_table"
STATION_TABLE_COLUMNS = [*STATION_COLUMNS, *census.STATION_CENSUS_COLUMNS]


def _load_stations_with_census(spark: SparkSession, data_dir: str) -> DataFrame:
    stations, tract_cover, census_records = run_concurrently(
        spark,
        lambda: combined_ridership(spark, data_dir),
        lambda: TractCover.of(read_table(spark, data_dir, "tracts")),
        lambda: census.build_census_records(read_table(spark, data_dir, "acs")),
    )
    return census.join_census_records(stations, tract_cover, census_records)


def _publish(stations: DataFrame, output_dir: str | None) -> DataFrame:
    spark = stations.sparkSession
    path = f"{resolve_output_dir(spark, output_dir)}/{TABLE_FOLDER}"
    station_table.write_station_table(stations, path)
    return station_table.read_station_table(spark, path)


def station_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all agencies' stations with their tract's ``geoid`` and all 22 census indicators."""
    return census.flatten_census(_load_stations_with_census(spark, data_dir))


def build_station_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the station table from the raw feeds, publish it as CSV and return the written rows."""
    stations = station_neighbourhoods(spark, data_dir)
    return _publish(stations.select(*STATION_TABLE_COLUMNS), output_dir)


def write_station_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an existing station table as CSV, and return the rows read back from those files."""
    return _publish(read_table(spark, data_dir, "station_table"), output_dir)


def census_gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations per agency by reason for missing census values: no coordinates, tract or estimate."""
    return neighbourhoods.count_census_gap_reasons(
        _load_stations_with_census(spark, data_dir)
    )


def tract_boardings_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boardings per resident across all agencies for every tract, including those without a station."""
    population = census.get_tract_population(read_table(spark, data_dir, "acs"))
    boundaries = read_table(spark, data_dir, "tracts")
    stations = empty_to_null(combined_ridership(spark, data_dir), "station")
    return neighbourhoods.compute_boardings_per_resident(
        stations, boundaries, population
    )


def nearest_station_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tract's nearest station, with population and vehicle availability, to identify gaps in rail access."""
    stations = empty_to_null(combined_ridership(spark, data_dir), "station")
    return access.station_access(
        read_table(spark, data_dir, "tracts"),
        stations,
        read_table(spark, data_dir, "acs"),
    )
