"""Input readers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators.splits import add_station_id
from railshed.operators.stops import normalize_stops
from railshed.operators.wide_months import MONTH_ATTRIBUTES, NAME_ATTRIBUTE
from railshed.schemas import REQUIRED_COLUMNS, MissingColumnsError
from railshed.session import materialize, repartition_small_scan
from railshed.sources.csv_files import scan_stops
from railshed.sources.deliveries import ParseResult
from railshed.sources.feature_pages import parse_feature_pages
from railshed.sources.tables import read_table, detect_table_format

MODEL_COLUMNS = ["station_id", *REQUIRED_COLUMNS["station_table"]]


def read_stops(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the stops for one feed or all feeds, raising if the name or coordinate columns are missing.

    If there is no ``stops`` table, a feed's stops are read from ``stops/<feed>.csv`` in file order.
    """
    if feed is not None and detect_table_format(spark, data_dir, "stops") is None:
        stops, rejected = scan_stops(spark, f"{data_dir}/stops/{feed}.csv")
        if rejection := rejected.first():
            raise MissingColumnsError(f"{rejection.file_id}: {rejection.reason}")
        return stops
    stops = normalize_stops(read_table(spark, data_dir, "stops"))
    return stops if feed is None else stops.filter(F.col("feed") == feed)


def read_stations_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station table, generating ``station_id`` where it is null and preserving existing IDs."""
    stations = read_table(spark, data_dir, "station_table")
    missing_id_df = stations.filter("station_id IS NULL").drop("station_id")
    if missing_id_df.isEmpty():
        return stations
    return stations.filter("station_id IS NOT NULL").unionByName(
        materialize(add_station_id(missing_id_df))
    )


def read_station_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station table's model columns for jobs that scan them repeatedly."""
    stations = read_stations_with_ids(spark, data_dir)
    selected_df = stations.selectExpr(*MODEL_COLUMNS)
    repartitioned_df = repartition_small_scan(selected_df, min_task_rows=20_000)
    return (
        selected_df
        if repartitioned_df is selected_df
        else materialize(repartitioned_df)
    )


def parse_wide_month_features(pages: DataFrame) -> ParseResult:
    """Parse the wide-format monthly feed from the latest parseable version of each saved page."""
    return parse_feature_pages(
        pages, [NAME_ATTRIBUTE, *MONTH_ATTRIBUTES], latest_only=True
    )
