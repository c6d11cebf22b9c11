"""Tests for census indicators, using synthetic ACS estimates."""

import pytest

from railshed.operators import census
from railshed.operators.columns import sentinels_to_null
from railshed.schemas import (
    ACS_SCHEMA,
    ACS_VARIABLES,
    NO_ESTIMATE_SENTINEL,
    TRACTS_SCHEMA,
)
from tests.geometry import make_square, make_tract
from tests.helpers import assert_rows, make_df


def make_acs_row(number, **overrides):
    values = {name: "200" if name.endswith("_001e") else "10" for name in ACS_VARIABLES}
    codes = {"state": "01", "county": "002", "tract": f"{number:06d}"}
    return codes | values | {"b23025_002e": "200"} | overrides


def test_each_indicator_uses_the_correct_acs_variables(spark):
    # Give each variable a distinct value. Use squares so that different sets of table lines have different sums.
    values = {
        name: (index + 10) ** 2 for index, name in enumerate(sorted(ACS_VARIABLES))
    }

    def sum_lines(table, *line_numbers):
        return sum(values[f"b{table}_{number:03d}e"] for number in line_numbers)

    def percent(table, *line_numbers, total_line=1):
        return 100 * sum_lines(table, *line_numbers) / sum_lines(table, total_line)

    row = make_acs_row(1, **{name: str(value) for name, value in values.items()})
    (indicators,) = census.compute_tract_indicators(
        make_df(spark, ACS_SCHEMA, [row] * 2)
    ).collect()
    assert indicators.asDict() == pytest.approx(
        {
            "geoid": "01002000001",
            "population": sum_lines("01003", 1),
            "percent_under_5": 100 * sum_lines("01001", 3, 27) / sum_lines("01003", 1),
            "pct_over_85": 100 * sum_lines("01001", 25, 49) / sum_lines("01003", 1),
            "pct_foreign_born": percent("05002", 13),
            "pct_no_vehicle_available": percent("08201", 2),
            "pct_commute_by_transit": percent("08301", 10),
            "pct_work_from_home": percent("08301", 21),
            "pct_married": percent("12001", 4, 13),
            "pct_bachelors_or_higher": percent("15003", 22, 23, 24, 25),
            "percent_below_poverty": percent("17001", 2),
            "median_income": sum_lines("19013", 1),
            "median_household_income": sum_lines("19013", 1),
            "gini_index": sum_lines("19083", 1),
            "per_capita_income": sum_lines("19301", 1),
            "pct_labor_force_unemployed": percent("23025", 5, total_line=2),
            "pct_renter_occupied": percent("25003", 3),
            "pct_multi_unit_housing": percent("25024", *range(4, 10)),
            "median_rent": sum_lines("25064", 1),
            "median_home_value": sum_lines("25077", 1),
            "pct_with_health_insurance": 100 - percent("27010", 17, 33, 50, 66),
            "pct_with_computer": percent("28001", 2),
            "pct_with_internet": 100 - percent("28002", 13),
        }
    )


def test_invalid_value_affects_only_dependent_indicators(spark):
    rows = [
        make_acs_row(1, b25003_001e="0", b25064_001e=""),
        make_acs_row(2, b25003_001e=str(NO_ESTIMATE_SENTINEL), b25064_001e="0"),
        make_acs_row(3, b25003_003e="n/a", b25064_001e=str(NO_ESTIMATE_SENTINEL)),
    ]
    indicators_df = census.compute_tract_indicators(make_df(spark, ACS_SCHEMA, rows))
    selected_df = indicators_df.select(
        "pct_renter_occupied", "median_rent", "pct_married"
    )
    assert_rows(
        selected_df, [(None, rent, 10.0) for rent in (None, 0, NO_ESTIMATE_SENTINEL)]
    )
    assert_rows(
        sentinels_to_null(selected_df), [(None, rent, 10.0) for rent in (None, 0, None)]
    )


def test_enrichment_does_not_drop_or_duplicate_points(spark):
    tracts = [
        make_tract("01002000001", make_square(0, 0, 0.1)),
        make_tract("01002000002", make_square(0.2, 0, 0.1)),
        make_tract("01002000003", make_square(0, 0, 0.3)),
    ]
    coordinates = [(0.05, 0.05), (0.05, 0.05), (0.05, 0.25), (5.0, 5.0), (None, 0.05)]
    points_df = make_df(spark, "latitude double, longitude double", coordinates)
    acs_df = make_df(
        spark, ACS_SCHEMA, [make_acs_row(1), make_acs_row(1), make_acs_row(3)]
    )
    assert_rows(
        census.enrich_with_census(
            points_df, make_df(spark, TRACTS_SCHEMA, tracts), acs_df
        ).select("geoid", "population"),
        [("01002000001", 200)] * 2 + [("01002000002", None)] + [(None, None)] * 2,
    )
