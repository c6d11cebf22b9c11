"""Transformations for the daily feed: rides by station and day, including duplicate and revised rows.

Each window partition holds at most one station's distinct days or years, so its size is bounded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.operators.columns import (
    drop_incomplete_rows,
    filter_time_range,
    add_source_columns,
)
from railshed.operators.stops import COORDINATE_COLUMNS, join_first_stop_coordinates
from railshed.operators.trends import add_year_over_year
from railshed.schemas import BOARDINGS_COLUMN

AGENCY = "Chicago CTA"
SAMPLE_YEAR = (date(2024, 1, 1), date(2025, 1, 1))

KEY_NOT_NULL_SQL = "stationname IS NOT NULL AND date IS NOT NULL"


def compute_mean_daily_rides(feed: DataFrame) -> DataFrame:
    """Average each station's non-null rides over all rows, without deduplicating days."""
    by_station = feed.filter("stationname IS NOT NULL").groupBy(
        F.col("stationname").alias("station")
    )
    return by_station.agg(F.avg("rides").alias(BOARDINGS_COLUMN))


def compute_daily_ridership(
    feed: DataFrame,
    stops: DataFrame,
    start: date = SAMPLE_YEAR[0],
    end: date = SAMPLE_YEAR[1],
    agency: str = AGENCY,
) -> DataFrame:
    """Return the average daily boardings of each station that has rides and coordinates."""
    with_coordinates = join_first_stop_coordinates(
        compute_mean_daily_rides(filter_time_range(feed, "date", start, end)), stops
    )
    return add_source_columns(
        drop_incomplete_rows(with_coordinates, [BOARDINGS_COLUMN, *COORDINATE_COLUMNS]),
        agency,
    )


def filter_valid_keys(feed: DataFrame) -> DataFrame:
    """Keep rows with a non-null station and date, casting the date to ``service_date``."""
    return feed.filter(KEY_NOT_NULL_SQL).selectExpr(
        "stationname", "CAST(date AS DATE) AS service_date", "rides", "published_at"
    )


def get_latest_rides(df: DataFrame) -> DataFrame:
    """Deduplicate to the latest published row per station and day, breaking ties by highest ``rides``.

    This is a max aggregation, so it is idempotent and independent of load order.
    """
    latest = F.max(F.struct("published_at", "rides")).alias("latest")
    deduplicated = df.groupBy("stationname", "service_date").agg(latest)
    return deduplicated.select(
        "stationname", "service_date", "latest.rides", "latest.published_at"
    )


def _filter_non_null_rides(df: DataFrame) -> DataFrame:
    return df.filter("rides IS NOT NULL").withColumnRenamed("stationname", "station")


def _build_monthly_day_masks(feed: DataFrame) -> DataFrame:
    """Pre-aggregate the feed to one row per station and ``month`` to reduce shuffle size.

    Bit ``n`` of ``days`` is set if the station reported on the month's ``n``-th day.
    """
    month = F.trunc("service_date", "month").alias("month")
    by_station_month = _filter_non_null_rides(filter_valid_keys(feed)).groupBy(
        "station", month
    )
    return by_station_month.agg(
        F.expr("bit_or(shiftleft(1L, day(service_date))) AS days"),
        F.expr("sum(CAST(rides AS DOUBLE)) AS rides"),
        F.count("*").alias("row_count"),
    )


def compute_yearly_ridership_change(feed: DataFrame) -> DataFrame:
    """Average each station's rides per calendar year and add the year-over-year change."""
    by_station_year = _build_monthly_day_masks(feed).groupBy(
        "station", F.year("month").alias("service_year")
    )
    yearly_means = by_station_year.agg(
        F.sum(F.bit_count("days")).alias("day_count"),
        (F.sum("rides") / F.sum("row_count")).alias(BOARDINGS_COLUMN),
    )
    return add_year_over_year(
        yearly_means, BOARDINGS_COLUMN, "service_year", by="station"
    )


def find_reporting_gaps(feed: DataFrame) -> DataFrame:
    """Find the ranges of missing days between a station's reports. A day with zero rides is not missing."""
    run_boundaries = (
        _build_monthly_day_masks(feed)
        .selectExpr("*", "explode(sequence(1, 31)) AS n")
        .filter("bit_get(days, n) > bit_get(days, n - 1) * bit_get(days, n + 1)")
        .selectExpr(
            "station",
            "date_add(month, n - 1) AS day",
            "bit_get(days, n - 1) = 0 AS opens",
        )
    )
    previous_day = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    gaps = run_boundaries.withColumn("previous", previous_day).filter(
        "opens AND datediff(day, previous) > 1"
    )
    return gaps.selectExpr(
        "station",
        "date_add(previous, 1) AS gap_start",
        "date_sub(day, 1) AS gap_end",
        "datediff(day, previous) - 1L AS gap_days",
    )


def flag_daily_ride_outliers(feed: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return days more than ``factor`` times above or below the station's median for that weekday and year."""
    weekday_window = Window.partitionBy(
        "station", F.year("service_date"), F.weekday("service_date")
    )
    rides = F.col("rides").cast("double")
    median_rides = F.col("typical_rides")
    direction = F.when(rides > factor * median_rides, "high").when(
        rides * factor < median_rides, "low"
    )
    return (
        _filter_non_null_rides(get_latest_rides(filter_valid_keys(feed)))
        .select("station", "service_date", "rides")
        .withColumn("typical_rides", F.median("rides").over(weekday_window))
        .withColumn("direction", direction)
        .filter("typical_rides > 0 AND direction IS NOT NULL")
    )
