"""Tests for the audit and report jobs, using small inputs with hand-computed expected values."""

import math
from datetime import date

import pytest

from railshed.plans import census, evaluation, features, ridership, stations, stops
from railshed.schemas import BOARDINGS_COLUMN, NO_ESTIMATE_SENTINEL
from tests.geometry import make_square, make_tract
from tests.helpers import NAN, assert_rows, write_tables
from tests.test_census import make_acs_row

GEOIDS = [f"0100200000{number}" for number in range(4)]
SAMPLE_TRACTS = [
    make_tract(geoid, make_square(number, 0, 0.5))
    for number, geoid in enumerate(GEOIDS)
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_stations(*rows):
    """Build station rows from (agency, boardings, population) tuples."""
    return [
        dict(
            zip(
                ["station_id", "agency", BOARDINGS_COLUMN, "population"], [str(n), *row]
            )
        )
        for n, row in enumerate(rows)
    ]


def test_acs_audit_assigns_each_value_to_one_category(run):
    raw_values = [None, " ", "n/a", "0.4", str(NO_ESTIMATE_SENTINEL), "-5", " 0 ", "+7"]
    rows = [
        make_acs_row(i, b25064_001e=value, b19083_001e=value)
        for i, value in enumerate(raw_values)
    ]
    audit_df = run(census.acs_value_audit, acs=rows * 2).filter(
        "variable IN ('b25064_001e', 'b19083_001e')"
    )
    assert_rows(
        audit_df,
        [
            ("01", "b25064_001e", 8, 2, 2, 1, 1, 1, 1),
            ("01", "b19083_001e", 8, 2, 1, 1, 1, 1, 2),
        ],
    )


def test_calibration_bins(run):
    scores = [(1.0, 1.0), (0.0, 0.9), (1.0, 0.25), (1.0, NAN), (2.0, 0.25)]
    bins_df = run(
        evaluation.calibration_bins,
        scored=[("s", "a", "test", *score) for score in scores],
    )
    assert_rows(
        bins_df,
        [
            ("test", 9, 2, 0.95, 0.5, 0.45, 0.405),
            ("test", 2, 1, 0.25, 1.0, 0.75, 0.5625),
        ],
    )


def test_confidence_intervals(run):
    scores = [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.1)]
    rows = [("s", "", "test", *score) for score in scores] + [
        ("s", "b", "train", 1.0, 0.5)
    ]
    # Both classes have placement values 1 and 0.75, so each adds 0.03125 / 2 to the AUC variance.
    test_metrics = (
        4,
        0.75,
        0.300636,
        0.954414,
        0.875,
        0.875 - 1.96 * math.sqrt(0.03125),
        1.0,
    )
    train_metrics = (1, 0.0, 0.0, 3.8416 / 4.8416, None, None, None)
    expected = [
        ("test", "", *test_metrics),
        ("test", None, *test_metrics),
        ("train", "b", *train_metrics),
        ("train", None, *train_metrics),
    ]
    assert_rows(
        run(evaluation.metric_confidence_intervals, scored=rows),
        expected,
        tolerance=1e-6,
    )


def test_census_gap_uses_first_matching_reason(run):
    feed = [
        ("s", 1.0, 0.25, longitude)
        for longitude in (None, 9.0, 2.25, 1.25, 0.25, 0.25, 0.25, 0.25)
    ]
    acs = [make_acs_row(0), make_acs_row(1, b25064_001e=str(NO_ESTIMATE_SENTINEL))]
    reasons_df = run(
        stations.census_gap_reasons, feed_ready=feed, tracts=SAMPLE_TRACTS, acs=acs
    ).drop("agency")
    gap_reasons = ["no_coordinates", "no_tract", "no_estimates", "missing_value"]
    assert_rows(
        reasons_df,
        [("complete", 4, 0.5), *[(reason, 1, 0.125) for reason in gap_reasons]],
    )


def test_boardings_per_resident_deduplicates_stations(run):
    feed = [
        ("A", 10.0, 0.1, 0.1),
        ("A", 30.0, 0.2, 0.2),
        ("", 5.0, 0.1, 0.1),
        (None, 20.0, 0.1, 0.1),
    ]
    feed += [("B", None, 0.1, 1.1), ("far", 99.0, 9.0, 9.0)]
    acs = [
        make_acs_row(0),
        make_acs_row(1, b01003_001e="0"),
        make_acs_row(2, b01003_001e="-1"),
    ]
    report_df = run(
        stations.tract_boardings_per_resident,
        feed_ready=feed,
        tracts=SAMPLE_TRACTS[:3],
        acs=acs,
    )
    expected_metrics = [(2, 50.0, 200, 0.25), (1, 0.0, 0, None), (0, 0.0, None, None)]
    assert_rows(
        report_df, [(geoid, *row) for geoid, row in zip(GEOIDS, expected_metrics)]
    )


def test_hourly_rows_are_aggregated_by_containing_tract(run):
    rows = [
        ("1", "0.1", "5"),
        ("1", "0.2", "-1"),
        ("2", "0.1", "n/a"),
        (None, "0.1", "2"),
    ]
    rows += [("1", "9", "7"), ("3", "", "1")]
    feed = [
        (1, complex_id, "X", latitude, "0.1", "2024-10-01T08:00:00", riders)
        for complex_id, latitude, riders in rows
    ]
    totals_df = run(
        census.tract_daily_boardings, feed_hourly=feed, tracts=SAMPLE_TRACTS
    )
    assert_rows(
        totals_df,
        [
            (GEOIDS[0], date(2024, 10, 1), 6.0, 4, 2),
            (None, date(2024, 10, 1), 8.0, 2, 2),
        ],
    )


def test_top_station_share_is_relative_to_agency_total(run):
    feed = [(name, 5.0) for name in "abcdefghijkl"] + [
        ("z", 40.0),
        ("z", 1.0),
        (None, 99.0),
        ("y", None),
    ]
    top_stations_df = run(ridership.top_stations_per_agency, feed_ready=feed).drop(
        "agency"
    )
    assert_rows(
        top_stations_df,
        [
            (1, "z", 40.0, 0.4),
            *[(rank, name, 5.0, 0.05) for rank, name in enumerate("abcdefghi", 2)],
        ],
    )


def test_station_name_audit_uses_first_matching_status(run):
    stop_rows = [
        ("monthly", "A", 1.0, 1.0),
        ("daily", "B", NAN, 1.0),
        ("daily", "B", None, 1.0),
        ("daily", "D", 1.0, 1.0),
    ]
    stop_rows += [("daily", "C", 1.0, None), ("daily", "C", None, 1.0)]
    feeds = {
        "feed_daily": [(name,) for name in "AABCD"],
        "feed_monthly": [],
        "feed_service_day": [],
    }
    audit_df = run(
        stops.station_name_audit,
        stops=[(n, *stop) for n, stop in enumerate(stop_rows)],
        **feeds,
    )
    assert_rows(
        audit_df.drop("feed"),
        [
            ("A", 2, 0, "no_stop"),
            ("B", 1, 2, "no_coordinates"),
            ("C", 1, 2, "several_stops"),
            ("D", 1, 1, "one_stop"),
        ],
    )


def test_agency_summary_indexes_agencies_in_code_point_order(run):
    rows = make_stations(
        *[("a", value) for value in (1.0, 2.0, 4.0, 9.0, NAN)],
        ("Z", float(NO_ESTIMATE_SENTINEL)),
    )
    summary_df = run(features.agency_summary, station_table=rows)
    assert_rows(
        summary_df,
        [("Z", 0, "agency_Z", 1, 0, None, 0), ("a", 1, "agency_a", 5, 4, 3.0, 2)],
    )


def test_null_and_sentinel_values_are_counted_separately(run):
    rows = make_stations(
        *[
            ("a", 1.0, value)
            for value in (None, NO_ESTIMATE_SENTINEL, NO_ESTIMATE_SENTINEL, -1, 6)
        ]
    )
    report_df = run(features.missing_value_report, station_table=rows).drop(
        "agency", "indicator"
    )
    assert_rows(report_df, [(5, 1, 2, 0.6, 2.5)] + [(5, 5, 0, 1.0, None)] * 18)


def test_indicator_contrast_treats_null_boardings_as_low_ridership(run):
    rows = make_stations(
        ("a", 1.0, 10),
        ("a", 2.0, 20),
        ("a", 3.0, 70),
        ("a", 4.0, NO_ESTIMATE_SENTINEL),
        ("a", None, 90),
    )
    contrast_df = run(features.indicator_contrast, station_table=rows).drop(
        "agency", "indicator"
    )
    assert_rows(contrast_df, [(1, 3, 70.0, 20.0)] + [(0, 0, None, None)] * 18)


def test_rank_correlation_handles_ties(run):
    pairs = [(1.0, 10), (2.0, 500), (2.5, None), (3.0, 10), (4.0, 900), (None, 1)]
    rows = make_stations(*[("a", *pair) for pair in pairs])
    # Centred ranks are (-1.5, -0.5, 0.5, 1.5) and (-1, 0.5, -1, 1.5), which gives 3 / sqrt(5 * 4.5).
    report_df = run(features.indicator_rank_correlation, station_table=rows).drop(
        "agency", "indicator"
    )
    assert_rows(report_df, [(4, 0.632456)] + [(0, None)] * 18)
