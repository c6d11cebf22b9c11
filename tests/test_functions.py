"""Test column expressions on hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from railshed.functions import aggregates, numbers, times
from tests.helpers import NAN, assert_rows, make_df


def assert_expression_results(spark, expression, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows(df.select("text", expression), cases.items(), tolerance=0)


def test_coerce_numeric_parses_decimals_and_returns_null_otherwise(spark):
    valid = {
        "12": 12.0,
        " 12 ": 12.0,
        "+8": 8.0,
        "-3": -3.0,
        "1e2": 100.0,
        ".5": 0.5,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        "-",
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1,204",
        "1d",
        "0x1p3",
    ]
    invalid += ["12\n", "\t12", "1 2", "١٢", "1e", None]
    assert_expression_results(
        spark, numbers.coerce_numeric("text"), valid | dict.fromkeys(invalid)
    )


def test_coerce_whole_preserves_integer_precision(spark):
    large_int = 2**53 + 1
    cases = {
        "12": 12,
        "12.0": 12,
        " 1e2 ": 100,
        f"{large_int}": large_int,
        f"{large_int}.0": large_int,
        "-0.0": 0,
    }
    assert_expression_results(
        spark,
        numbers.coerce_whole("text"),
        cases | dict.fromkeys(["12.5", "1e30", "NaN", ""]),
    )


def test_optional_number_accepts_only_signed_integers_by_default(spark):
    cases = {"0": 0, " +7 ": 7, "-666666666": -666666666}
    assert_expression_results(
        spark,
        numbers.optional_number("text"),
        cases | dict.fromkeys(["", "12.0", "9" * 30, None]),
    )
    assert_expression_results(
        spark, numbers.optional_number("text", "double"), {"0.41": 0.41, "": None}
    )


def test_positive_or_null_keeps_only_positive_counts(spark):
    cases = {"5": 5, "0": None, "-666666666": None, "x": None}
    assert_expression_results(spark, numbers.positive_or_null("text"), cases)


def test_percentages_are_unclamped_and_propagate_nulls(spark):
    rows = [
        (10, 10, 200),
        (300, 0, 200),
        (None, 1, 200),
        (1, 1, 0),
        (2**62, 2**62, 2**62),
    ]
    counts_df = make_df(spark, "a bigint, b bigint, total bigint", rows)
    shares_df = counts_df.select(
        numbers.share_pct(["a", "b"], "total"),
        numbers.complement_pct(["a", "b"], "total"),
    )
    assert_rows(
        shares_df,
        [(10.0, 90.0), (150.0, -50.0), (None, None), (None, None), (200.0, -100.0)],
    )


def test_row_mean_skips_nulls(spark):
    df = make_df(
        spark, "a double, b double, c double", [(10.0, None, 30.0), (None, None, None)]
    )
    means_df = df.select(
        numbers.row_mean(["a", "b", "c"]), numbers.pct_to_fraction("a")
    )
    assert_rows(means_df, [(20.0, 0.1), (None, None)])


def test_parse_local_time_accepts_only_complete_valid_timestamps(spark):
    valid = {
        "2024-10-07T08:00:00": datetime(2024, 10, 7, 8),
        "2024-10-06T02:30:00.000": datetime(2024, 10, 6, 2, 30),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    invalid = [
        "2024-10-32T08:00:00",
        "2023-02-29T08:00:00",
        "2024-10-07T24:00:00",
        "2024-10-07",
    ]
    invalid += [
        "2024-10-07T08:00:60",
        "2024-10-07 08:00:00",
        "2024-10-07T08:00:00Z",
        "",
        None,
    ]
    invalid += [" 2024-10-07T08:00:00", "2024-10-07T08:00:00\n", "2024-10-07T08:00:00."]
    assert_expression_results(
        spark, times.parse_local_time("text"), valid | dict.fromkeys(invalid)
    )


def test_weeks_start_on_monday(spark):
    cases = {
        "2024-10-06T23:59:59": date(2024, 9, 30),
        "2024-10-07T00:00:00": date(2024, 10, 7),
    }
    assert_expression_results(
        spark, times.week_start(times.service_date("text")), cases
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_aggregates_skip_missing_values_in_any_row_order(spark, partitions):
    rows = [("a", 1, None), ("a", 2, 9.0), ("a", 2, 4.0), ("a", 3, 1.0), ("b", 1, None)]
    df = make_df(spark, "key string, position int, value double", rows).repartition(
        partitions
    )
    aggregated_df = df.groupBy("key").agg(
        aggregates.first_non_null("value", "position"),
        aggregates.sum_or_zero(F.coalesce("value", F.lit(NAN))),
    )
    assert_rows(aggregated_df, [("a", 4.0, 14.0), ("b", None, 0.0)])
