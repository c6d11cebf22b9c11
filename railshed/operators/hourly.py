"""The hourly feed: entries by station complex and hour, with every value delivered as text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.aggregates import first_non_null, sum_or_zero
from railshed.functions.numbers import coerce_numeric
from railshed.functions.times import parse_local_time, service_date, week_start
from railshed.operators.columns import (
    filter_time_range,
    add_source_columns,
    add_column_evaluated_once,
)
from railshed.operators.limits import take_first_rows
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.schemas import BOARDINGS_COLUMN

AGENCY = "NYC Subway"
SAMPLE_WEEK = (date(2024, 10, 7), date(2024, 10, 14))

COMPLEX_KEY = ["station_complex_id", "station_complex"]
DAY_KEY = [*COMPLEX_KEY, "service_date"]


def add_time_columns(feed: DataFrame) -> DataFrame:
    """Add ``transit_time`` and ``service_date``, both null where the time is unreadable."""
    timed = add_column_evaluated_once(
        feed, "transit_time", parse_local_time("transit_timestamp")
    )
    return timed.withColumn("service_date", F.col("transit_time").cast("date"))


def filter_valid_times(feed: DataFrame) -> DataFrame:
    """Keep the rows whose time is readable, adding the columns of :func:`with_times`."""
    return add_time_columns(feed).filter("transit_time IS NOT NULL")


def aggregate_by_position(feed: DataFrame, *keys: str) -> DataFrame:
    """Give ``ridership``, ``row_count`` and ``first_time`` per ``keys``, day and reported position.

    Grouping on the coordinates as text makes the pass over the raw feed a plain hash aggregation,
    and leaves few of them to be read as numbers.
    """
    groups = filter_valid_times(feed).groupBy(
        *keys, "service_date", *COORDINATE_COLUMNS
    )
    totals = groups.agg(
        sum_or_zero(coerce_numeric("ridership")).alias("ridership"),
        F.count("*").alias("row_count"),
        F.min("transit_time").alias("first_time"),
    )
    return totals.withColumns(
        {name: coerce_numeric(name) for name in COORDINATE_COLUMNS}
    )


def filter_valid_stations(feed: DataFrame) -> DataFrame:
    """Keep the rows that say which station complex they belong to."""
    return feed.filter("station_complex_id IS NOT NULL AND station_complex IS NOT NULL")


def _count_rows_per_timestamp(feed: DataFrame) -> DataFrame:
    return add_time_columns(
        feed.groupBy("transit_timestamp").agg(F.count("*").alias("row_count"))
    )


def count_invalid_times(feed: DataFrame) -> int:
    """Count the rows that every figure leaves out because their time cannot be read."""
    unreadable = _count_rows_per_timestamp(feed).filter("transit_time IS NULL")
    return unreadable.agg(F.sum("row_count")).first()[0] or 0


def get_earliest_rows(feed: DataFrame, limit: int) -> DataFrame:
    """Take the first ``limit`` rows by time, record and publication, with ``rows_available``.

    Daily row counts show on which day the limit is reached, so later days are not read again.
    """
    days = (
        _count_rows_per_timestamp(feed)
        .dropna()
        .groupBy("service_date")
        .agg(F.sum("row_count"))
    )
    available, end = 0, None
    for day, rows in sorted(days.collect()):
        if end is None and available >= limit:
            end = day
        available += rows
    candidates = filter_valid_times(
        filter_time_range(feed, "transit_timestamp", date.min, end)
    ).select("record_id", "published_at", "transit_time", *COMPLEX_KEY, "ridership")
    first = take_first_rows(
        candidates, limit, ["transit_time", "record_id", "published_at"]
    )
    return first.withColumn("rows_available", F.lit(available).cast("bigint"))


def daily_totals(feed: DataFrame) -> DataFrame:
    """Total ridership per station complex and day, with the day's earliest known coordinates."""
    return (
        aggregate_by_position(filter_valid_stations(feed), *COMPLEX_KEY)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("ridership").alias("ridership"),
            F.sum("row_count").alias("row_count"),
            *[
                first_non_null(name, "first_time").alias(name)
                for name in COORDINATE_COLUMNS
            ],
        )
    )


def average_daily_totals(daily: DataFrame, *period: Column | str) -> DataFrame:
    """Average each complex's daily totals over the days present, optionally within a period."""
    return (
        daily.groupBy(*period, *COMPLEX_KEY)
        .agg(
            F.avg("ridership").alias(BOARDINGS_COLUMN),
            *[
                first_non_null(name, "service_date").alias(name)
                for name in COORDINATE_COLUMNS
            ],
            F.count("*").alias("day_count"),
        )
        .withColumnRenamed("station_complex", "station")
    )


def hourly_ridership(
    feed: DataFrame,
    start: date = SAMPLE_WEEK[0],
    end: date = SAMPLE_WEEK[1],
    agency: str = AGENCY,
) -> DataFrame:
    """Give each complex's average daily boardings from ``start`` up to but excluding ``end``."""
    days = daily_totals(filter_time_range(feed, "transit_timestamp", start, end))
    return add_source_columns(average_daily_totals(days).drop("day_count"), agency)


def compute_weekly_ridership(feed: DataFrame, agency: str = AGENCY) -> DataFrame:
    """Give each complex's average daily boardings for every calendar week that it has rows in."""
    weeks = average_daily_totals(
        daily_totals(feed), week_start("service_date").alias("week_start")
    )
    return add_source_columns(weeks, agency).select(
        *weeks.columns[:-1], "agency", "day_count"
    )


def compute_hour_of_day_profile(feed: DataFrame) -> DataFrame:
    """Break each complex's average day down by hour and mark the earliest busiest hour."""
    rows = filter_valid_times(filter_valid_stations(feed)).withColumns(
        {
            "hour": F.hour("transit_time"),
            "riders": F.zeroifnull(coerce_numeric("ridership")),
        }
    )
    # Carrying the 24 hours side by side shuffles one row per day, not one per hour.
    per_day = ", ".join(f"sum(IF(hour = {hour}, riders, NULL))" for hour in range(24))
    overall = ", ".join(f"sum(hours[{hour}])" for hour in range(24))
    complexes = (
        rows.groupBy(*DAY_KEY)
        .agg(F.expr(f"array({per_day}) AS hours"))
        .groupBy(*COMPLEX_KEY)
        .agg(F.expr(f"array({overall}) AS hours"), F.count("*").alias("day_count"))
    )
    hours = complexes.select("*", F.posexplode("hours").alias("hour_of_day", "riders"))
    return hours.filter("riders IS NOT NULL").selectExpr(
        "station_complex_id",
        "station_complex AS station",
        "hour_of_day",
        "riders / day_count AS avg_boardings",
        "hour_of_day = array_position(hours, array_max(hours)) - 1 AS is_peak",
    )


def estimate_active_complexes(feed: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate how many complexes report per hour, and per day with ``hour_of_day`` null.

    Hourly HyperLogLog sketches are merged into the daily ones, so the feed is read once. The
    default size has a standard error of 0.8%.
    """
    rows = filter_valid_times(feed.filter("station_complex_id IS NOT NULL"))
    hours = rows.groupBy(
        "service_date", F.hour("transit_time").alias("hour_of_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("station_complex_id"), sketch_bits).alias("ids"),
    )
    levels = [["service_date", "hour_of_day"], ["service_date"]]
    return hours.groupingSets(levels, "service_date", "hour_of_day").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("complex_count"),
    )


def add_validation_status(feed: DataFrame) -> DataFrame:
    """Add the parsed times and a ``status``: ``bad_time``, ``no_station`` or ``accepted``."""
    status = (
        F.when(F.isnull("transit_time"), "bad_time")
        .when(
            F.isnull("station_complex_id") | F.isnull("station_complex"), "no_station"
        )
        .otherwise("accepted")
    )
    return add_time_columns(feed).withColumn("status", status)


def get_accepted_rows(feed: DataFrame) -> DataFrame:
    """Give the valid rows with typed times and numbers. An unreadable number is just null."""
    numbers = {
        name: coerce_numeric(name) for name in ("ridership", *COORDINATE_COLUMNS)
    }
    return (
        filter_valid_times(filter_valid_stations(feed))
        .withColumns(numbers)
        .drop("transit_timestamp")
    )


def get_quarantined_rows(feed: DataFrame) -> DataFrame:
    """Give the invalid rows unchanged, with their ``status``."""
    return (
        add_validation_status(feed)
        .filter("status != 'accepted'")
        .select(*feed.columns, "status")
    )


def build_ingestion_audit(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Account for every landed row by status and service day."""
    good = accepted.select(
        F.lit("accepted").alias("status"), "service_date", "ridership"
    )
    bad = quarantined.select(
        "status", service_date("transit_timestamp"), coerce_numeric("ridership")
    )
    return (
        good.union(bad)
        .groupBy("status", "service_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("ridership")).alias("null_ridership"),
            sum_or_zero("ridership").alias("ridership"),
        )
    )


def compute_batch_totals(load: DataFrame) -> DataFrame:
    """Reduce one load of hourly rows to daily totals that :func:`add_totals` can merge."""
    days = get_accepted_rows(load).groupBy(*DAY_KEY)
    return days.agg(
        sum_or_zero("ridership").alias("ridership"),
        F.count("*").alias("row_count"),
        F.max("published_at").alias("last_published_at"),
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Add up the totals that several loads gave for the same complex and day."""
    return totals.groupBy(*DAY_KEY).agg(
        F.sum("ridership").alias("ridership"),
        F.sum("row_count").alias("row_count"),
        F.max("last_published_at").alias("last_published_at"),
    )
