"""Test the six ridership feeds and their historical series on small, hand-computed examples."""

import logging
from datetime import date, datetime

import pytest

from railshed import schemas
from railshed.operators import (
    columns,
    daily,
    hourly,
    limits,
    monthly,
    seasonal,
    wide_months,
)
from railshed.operators.stops import normalize_stops
from railshed.plans import ridership
from tests.helpers import NAN, assert_rows, make_df, write_tables

PUBLISHED_AT = datetime(2025, 1, 1)


@pytest.fixture
def stops(spark):
    rows = [
        (2, "any", "A", 42.1, -71.1),
        (1, "any", "A", NAN, -71.0),
        (3, "any", "B", 42.2, -71.2),
    ]
    return normalize_stops(
        make_df(spark, schemas.STOPS_SCHEMA, [*rows, (4, "any", "c", 1.0, 1.0)])
    )


def make_hourly_row(
    complex_id, day_hour, riders, latitude=None, longitude=None, name="X"
):
    return (
        1,
        complex_id,
        name,
        latitude,
        longitude,
        f"2024-10-{day_hour}:00:00",
        riders,
        "full",
        PUBLISHED_AT,
    )


def test_season_totals_use_shared_service_day_denominator(spark, stops):
    rows = [
        ("A", "wk", 5, 100.0),
        ("A", "wk", 4, 40.0),
        ("A", "sat", 2, 70.0),
        ("B", "wk", 5, 35.0),
        ("B", None, 99, 5.0),
        ("C", "wk", 5, NAN),
        (None, "sun", 3, 9.0),
    ]
    schema = "stop_name string, day_type_id string, number_service_days bigint, total_ons double"
    feed_df = make_df(spark, schema, rows)
    assert_rows(
        seasonal.compute_service_day_ridership(feed_df, stops).drop("agency"),
        [("A", 21.0, 42.1, -71.0), ("B", 4.0, 42.2, -71.2), ("C", 0.0, None, None)],
    )
    zero_days_df = make_df(spark, schema, [("A", "wk", 0, 10.0)])
    assert_rows(seasonal.compute_boardings_per_service_day(zero_days_df), [("A", None)])


def test_monthly_ridership_has_one_row_per_mode_and_stop(spark, stops):
    rows = [
        ("A", "Light Rail", "1", "Jan", 2020, 10.0),
        ("A", "Light Rail", "2", "Jan", 2020, 20.0),
        ("A", "Light Rail", "1", "Feb", 2020, 50.0),
        ("A", "Streetcar", "3", "Jan", 2020, 4.0),
        ("B", "light rail", "4", "Jan", 2020, 99.0),
        ("C", "Streetcar", "3", "Jan", 2020, None),
    ]
    result_df = monthly.compute_monthly_ridership(
        make_df(spark, schemas.FEED_MONTHLY, rows), stops
    )
    assert_rows(
        result_df.select("station", "stop_seq", "avg_boardings_per_day"),
        [
            ("A", 1, 40.0),
            ("A", 2, 40.0),
            ("A", 1, 4.0),
            ("A", 2, 4.0),
            ("C", None, 0.0),
        ],
    )


def test_year_over_year_is_null_when_prior_year_is_missing(spark):
    rows = [("A", "Streetcar", "1", "May", 2017 + i, float(i)) for i in (0, 1, 2, 4)]
    totals_df = monthly.compute_monthly_stop_totals(
        make_df(spark, schemas.FEED_MONTHLY, rows)
    )
    assert_rows(
        totals_df.select("year_", "year_before", "ratio"),
        [(2017, None, None), (2018, 0.0, None), (2019, 1.0, 2.0), (2021, None, None)],
    )


def test_hourly_ridership_treats_day_with_only_invalid_counts_as_zero(spark):
    rows = [
        make_hourly_row("1", "06T23", "999", "1", "1"),
        make_hourly_row("1", "07T00", "10", "41", "n/a"),
        make_hourly_row("1", "07T00", "0", "40"),
        make_hourly_row("1", "07T23", "20", "39", "-70"),
        make_hourly_row("1", "08T08", "n/a", "38", "-71"),
        make_hourly_row("1", "09T25", "999"),
        make_hourly_row("1", "14T00", "999"),
        make_hourly_row("2", "09T08", "7"),
        make_hourly_row(None, "09T08", "999"),
    ]
    result_df = hourly.hourly_ridership(make_df(spark, schemas.FEED_HOURLY, rows)).drop(
        "agency"
    )
    assert_rows(result_df, [("1", "X", 15.0, 40.0, -70.0), ("2", "X", 7.0, None, None)])


def test_peak_hour_tie_resolves_to_earliest_hour(spark):
    rows = [
        make_hourly_row("1", "07T17", "6"),
        make_hourly_row("1", "08T08", "6"),
        make_hourly_row("1", "09T03", None),
    ]
    profile_df = hourly.compute_hour_of_day_profile(
        make_df(spark, schemas.FEED_HOURLY, rows)
    )
    assert_rows(
        profile_df.select(profile_df.columns[2:]),
        [(3, 0.0, False), (8, 2.0, True), (17, 2.0, False)],
    )


def test_daily_ridership_drops_stations_without_rides_or_coordinates(spark, stops):
    rows = [
        ("A", datetime(2024, 1, 1), 10),
        ("A", datetime(2024, 12, 31), 30),
        ("A", datetime(2025, 1, 1), 999),
        ("B", datetime(2024, 6, 1), None),
        ("Z", datetime(2024, 6, 1), 5),
    ]
    result_df = daily.compute_daily_ridership(
        make_df(spark, schemas.FEED_DAILY, rows), stops
    )
    assert_rows(result_df, [("A", 20.0, 42.1, -71.0, "Chicago CTA")])


def test_reporting_gaps_include_null_rides_but_not_zero_rides(spark):
    rows = [
        ("A", datetime(2024, 1, day), rides)
        for day, rides in [(1, 0), (2, None), (4, 5), (5, 5)]
    ]
    gaps_df = daily.find_reporting_gaps(make_df(spark, schemas.FEED_DAILY, rows))
    assert_rows(gaps_df, [("A", date(2024, 1, 2), date(2024, 1, 3), 2)])


def test_outlier_detection_ignores_superseded_records(spark):
    mondays = [(1, 10), (8, 10), (15, 30), (22, 31), (29, 3)]
    rows = [
        ("A", datetime(2024, 1, day), rides, PUBLISHED_AT) for day, rides in mondays
    ]
    superseded_row = ("A", datetime(2024, 1, 1), 9999, datetime(2024, 1, 2))
    outliers_df = daily.flag_daily_ride_outliers(
        make_df(spark, schemas.FEED_DAILY, [*rows, superseded_row])
    )
    assert_rows(
        outliers_df.select(outliers_df.columns[2:]),
        [(31, 10.0, "high"), (3, 10.0, "low")],
    )


def test_wide_month_ridership_drops_features_without_monthly_values_or_coordinates(
    spark,
):
    months = dict(
        list(
            wide_months.build_fiscal_year_attributes("fy.", date(2019, 11, 1)).items()
        )[:3]
    )
    assert list(months) == ["fy.Nov_2019", "fy.Dec_2019", "fy.Jan_2020"]
    schema = ", ".join(f"`{name}` string" for name in ["the.name", *months])
    rows = [
        ("P", "10", "x", "30", 1.0, 2.0),
        ("Q", None, "", "NaN", 1.0, 2.0),
        ("R", "5", "5", "5"),
    ]
    features_df = make_df(spark, f"{schema}, latitude double, longitude double", rows)
    result_df = wide_months.compute_wide_month_ridership(
        features_df, months, "the.name"
    )
    assert_rows(result_df, [("P", 20.0, 1.0, 2.0, "WMATA")])


def test_feeds_are_unioned_by_column_name(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)] * 2)
    second_df = make_df(spark, "b int", [(3,)])
    assert_rows(
        columns.union_feeds([first_df, None, second_df]), [(1, 2), (1, 2), (None, 3)]
    )


def test_logs_warnings_for_missing_feeds_and_malformed_input(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path,
        feed_hourly=[
            make_hourly_row("1", "07T08", "4"),
            make_hourly_row("1", "32T08", "4"),
        ],
        feature_pages=[(1, 1, 0, 1, None)],
    )
    with caplog.at_level(logging.WARNING):
        stations_df = ridership.combined_ridership(spark, input_dir)
    assert_rows(stations_df, [("X", 4.0, None, None, "NYC Subway", None)])
    assert "feed_daily is unavailable" in caplog.text
    assert "1 saved map pages are unreadable" in caplog.text
    # Counting invalid timestamps requires a full history scan, so only the hourly job does it.
    assert "unreadable time" not in caplog.text
    ridership.hourly_ridership(spark, input_dir)
    assert "1 hourly rows have an unreadable time" in caplog.text


def test_combined_ridership_raises_when_all_feeds_are_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="No ridership feed"):
        ridership.combined_ridership(spark, str(tmp_path))


def test_stop_list_missing_coordinate_column_raises(spark, tmp_path):
    input_dir = write_tables(tmp_path, feed_daily=[])
    make_df(spark, "station string, stop_lat double", []).write.parquet(
        f"{input_dir}/stops.parquet"
    )
    with pytest.raises(schemas.MissingColumnsError, match="stop_lon"):
        ridership.combined_ridership(spark, input_dir)


@pytest.mark.parametrize("limit", [1, 7, 300, 2000, 9000])
def test_take_first_rows_matches_sort_and_limit(spark, limit):
    rows = [(0 if i % 3 == 0 else i * 7919 % 500, i % 1500) for i in range(3000)]
    limited_df = limits.take_first_rows(
        make_df(spark, "a int, b int", rows), limit, ["a", "b"]
    )
    assert_rows(limited_df, sorted(rows)[:limit])
