"""The service-day feed: one season's boardings by stop, route, hour and day type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.functions.aggregates import sum_or_zero
from railshed.operators.columns import add_source_columns
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.stops import join_first_stop_coordinates
from railshed.schemas import BOARDINGS_COLUMN

AGENCY = "MBTA"


def get_service_days(feed: DataFrame) -> DataFrame:
    """Return the season's ``service_days`` per day type, taken as the maximum reported value."""
    by_day_type = feed.filter("day_type_id IS NOT NULL").groupBy("day_type_id")
    return by_day_type.agg(F.max("number_service_days").alias("service_days"))


def compute_total_service_days(feed: DataFrame) -> DataFrame:
    """Return the season's total service days as a single row; null if no day type reports a count."""
    return get_service_days(feed).agg(F.sum("service_days").alias("total_service_days"))


def compute_station_totals(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the season's boardings by station and any additional grouping columns."""
    keys = ["station", *extra_keys]
    grouped = (
        feed.withColumnRenamed("stop_name", "station")
        .dropna(subset=keys)
        .groupBy(*keys)
    )
    return grouped.agg(sum_or_zero("total_ons").alias("total_ons"))


def compute_boardings_per_service_day(feed: DataFrame) -> DataFrame:
    """Divide each station's total boardings by the feed-wide number of service days."""
    average = F.try_divide("total_ons", compute_total_service_days(feed).scalar())
    return compute_station_totals(feed).select(
        "station", average.alias(BOARDINGS_COLUMN)
    )


def compute_service_day_ridership(
    feed: DataFrame, stops: DataFrame, agency: str = AGENCY
) -> DataFrame:
    """Return each station's average boardings per service day, with coordinates where available."""
    return add_source_columns(
        join_first_stop_coordinates(compute_boardings_per_service_day(feed), stops),
        agency,
    )


def compute_day_type_ridership(feed: DataFrame) -> DataFrame:
    """Compute average boardings per station and day type."""
    totals = lookup(
        compute_station_totals(feed, "day_type_id"),
        broadcast_if_small(get_service_days(feed)),
        "day_type_id",
    )
    average = F.try_divide("total_ons", "service_days").alias(BOARDINGS_COLUMN)
    return totals.select("station", "day_type_id", "total_ons", "service_days", average)
