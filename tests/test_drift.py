"""Test drift between stored and delivered stations against a reference Kolmogorov-Smirnov test."""

import math
from bisect import bisect_right

from railshed.operators.drift import compute_indicator_drift
from railshed.plans import deliveries
from railshed.schemas import INDICATORS, NO_ESTIMATE_SENTINEL, STATION_TABLE_SCHEMA
from tests.helpers import NAN, assert_rows, make_df, read_table_rows
from tests.test_deliveries import reference_station_rows


def reference_ks_test(*samples):
    left, right = (
        sorted(
            v for v in sample if v is not None and v == v and v != NO_ESTIMATE_SENTINEL
        )
        for sample in samples
    )
    if not left or not right:
        return len(left), len(right), None, None
    ks_stat = max(
        abs(bisect_right(left, v) / len(left) - bisect_right(right, v) / len(right))
        for v in left + right
    )
    return (
        len(left),
        len(right),
        ks_stat,
        ks_stat > 1.358 * math.sqrt(1 / len(left) + 1 / len(right)),
    )


def test_indicator_drift_matches_hand_computed_values(spark):
    def stations(**rents_by_agency):
        return make_df(
            spark,
            "agency string, rent double",
            [
                (agency, v)
                for agency in rents_by_agency
                for v in rents_by_agency[agency]
            ],
        )

    stored_df = stations(
        tied=[1.0, 1.0, 2.0] * 50,
        shifted=[-1.0, 0.0] * 5,
        old=[3.0],
        few=[1.0, 2.0],
        blank=[None],
    )
    delivered_df = stations(
        tied=[1.0, 2.0, 1.0, NAN, NO_ESTIMATE_SENTINEL],
        shifted=[0.5] * 5,
        Old=[3.0],
        few=[2.0],
    )
    assert_rows(
        compute_indicator_drift(stored_df, delivered_df, ["rent"]).drop("indicator"),
        [
            ("tied", 150, 3, 0.0, False),
            ("shifted", 10, 5, 1.0, True),
            ("few", 2, 1, 0.5, False),
            ("old", 1, 0, None, None),
            ("Old", 0, 1, None, None),
            ("blank", 0, 0, None, None),
        ],
    )


def test_drift_job_uses_latest_delivery_per_station(spark, data_dir):
    sorted_rows = sorted(reference_station_rows(data_dir), key=lambda row: row[:2])
    latest_by_station = {
        row[2]: dict(zip(STATION_TABLE_SCHEMA.names, row[2:])) for row in sorted_rows
    }
    datasets = read_table_rows(data_dir, "station_table"), list(
        latest_by_station.values()
    )
    expected = [
        (
            agency,
            indicator,
            *reference_ks_test(
                *[
                    [row[indicator] for row in rows if row["agency"] == agency]
                    for rows in datasets
                ]
            ),
        )
        for agency in {row["agency"] for rows in datasets for row in rows}
        for indicator in INDICATORS
    ]
    assert_rows(deliveries.delivered_indicator_drift(spark, data_dir), expected)
