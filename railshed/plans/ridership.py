"""Jobs that aggregate each agency's feed to average daily boardings per station."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators import daily, hourly, monthly, ready, seasonal, wide_months
from railshed.operators.columns import add_source_columns, union_feeds
from railshed.operators.labels import label_above_median, median_table
from railshed.operators.limits import get_top_stations
from railshed.operators.ordering import percentile_rank
from railshed.plans.deliveries import scan_json_records
from railshed.plans.inputs import read_stops, parse_wide_month_features
from railshed.schemas import BOARDINGS_COLUMN
from railshed.session import materialize, run_concurrently
from railshed.sources.tables import read_table, detect_table_format

log = logging.getLogger(__name__)

STATION_COLUMNS = [
    "station",
    BOARDINGS_COLUMN,
    "latitude",
    "longitude",
    "agency",
    "dataset",
]


def _warn_on_invalid_times(feed: DataFrame) -> None:
    if invalid_count := hourly.count_invalid_times(feed):
        log.warning(
            "%d hourly rows have an unreadable time and are left out", invalid_count
        )


def service_day_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate seasonal boardings to each station's average per service day, with coordinates."""
    feed = read_table(spark, data_dir, "feed_service_day")
    return seasonal.compute_service_day_ridership(
        feed, read_stops(spark, data_dir, "service_day")
    )


def monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly ridership for light rail and streetcar stations, returning one row per stop."""
    feed = read_table(spark, data_dir, "feed_monthly")
    return monthly.compute_monthly_ridership(
        feed, read_stops(spark, data_dir, "monthly")
    )


def hourly_ridership(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = hourly.SAMPLE_WEEK
) -> DataFrame:
    """Average one week of hourly entries per station complex and day, logging unreadable times."""
    feed = read_table(spark, data_dir, "feed_hourly")
    _warn_on_invalid_times(feed)
    return hourly.hourly_ridership(feed, *period)


def daily_ridership(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = daily.SAMPLE_YEAR
) -> DataFrame:
    """Average one year of daily rides for stations with known coordinates."""
    feed = read_table(spark, data_dir, "feed_daily")
    return daily.compute_daily_ridership(
        feed, read_stops(spark, data_dir, "daily"), *period
    )


def wide_month_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the twelve monthly attributes of each saved map feature, logging malformed pages."""
    features = parse_wide_month_features(read_table(spark, data_dir, "feature_pages"))
    return wide_months.compute_wide_month_ridership(
        features.reported("saved map pages")
    )


def precomputed_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an agency's precomputed station averages, usually sent as CSV, and add source columns."""
    return ready.clean_precomputed_ridership(read_table(spark, data_dir, "feed_ready"))


def saved_replies_to_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station averages for the three agencies whose coordinates come from a stop list.

    Raw files can be read without preprocessing: feature pages in ``feed_service_day.json/`` and
    ``feed_monthly.json/``, exports in ``feed_daily.json/``, and stop lists in ``stops/<feed>.csv``.
    """
    jobs = (service_day_ridership, monthly_ridership, daily_ridership)
    feeds = run_concurrently(spark, *[partial(job, spark, data_dir) for job in jobs])
    return union_feeds(feeds).select(
        "station", BOARDINGS_COLUMN, "latitude", "longitude", "agency", "mode"
    )


def hourly_exports_to_ridership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute average daily boardings per station complex across all dates in the hourly export files."""
    records = scan_json_records(spark, data_dir, output_dir)
    _warn_on_invalid_times(records)
    stations = hourly.average_daily_totals(hourly.daily_totals(records))
    return add_source_columns(stations, hourly.AGENCY).select(
        *stations.columns[:-1], "agency", "day_count"
    )


def _compute_sample_week_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_ridership(read_table(spark, data_dir, "feed_hourly"))


_FEED_JOBS = {
    "feed_ready": precomputed_ridership,
    "feature_pages": wide_month_ridership,
    "feed_service_day": service_day_ridership,
    "feed_monthly": monthly_ridership,
    "feed_hourly": _compute_sample_week_ridership,
    "feed_daily": daily_ridership,
}


def combined_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the station ridership of all six agencies. Missing feeds are logged and skipped."""

    def run_feed_job(table_name: str) -> DataFrame | None:
        if detect_table_format(spark, data_dir, table_name) is None:
            log.warning("%s is unavailable in %s and is skipped", table_name, data_dir)
            return None
        return _FEED_JOBS[table_name](spark, data_dir)

    feeds = run_concurrently(
        spark, *[partial(run_feed_job, name) for name in _FEED_JOBS]
    )
    stations = union_feeds(feeds)
    if "dataset" not in stations.columns:
        stations = stations.withColumn("dataset", F.lit(None).cast("string"))
    # Downstream steps read the stations multiple times, so materialize to avoid rescanning the raw feeds.
    return materialize(stations.select(*STATION_COLUMNS))


def busy_station_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each station complex in the hourly feed and flag those above the median."""
    stations = materialize(_compute_sample_week_ridership(spark, data_dir))
    rank_col = "percentile_rank"
    ranked, medians = run_concurrently(
        spark,
        partial(
            percentile_rank,
            stations.withColumn(rank_col, F.col(BOARDINGS_COLUMN)),
            [rank_col],
        ),
        partial(median_table, stations),
    )
    return label_above_median(ranked, medians=medians).select(
        "station_complex_id",
        "station",
        BOARDINGS_COLUMN,
        "agency_median",
        "above_median",
        rank_col,
    )


def top_stations_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's ten busiest stations with their share of its boardings."""
    return get_top_stations(combined_ridership(spark, data_dir))
