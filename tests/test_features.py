"""Test feature preparation and applying a fitted encoder to new stations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from railshed.operators import features
from railshed.plans import features as jobs
from railshed.plans import features_sql, steps
from railshed.plans.inputs import read_stations_with_ids
from railshed.schemas import (
    INDICATORS,
    NO_ESTIMATE_SENTINEL,
    PERCENT_COLUMNS,
    SIZE_COLUMNS,
    STATION_TABLE_SCHEMA,
    MissingColumnsError,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_imputes_nulls_with_exact_median(spark):
    df = make_df(
        spark, "a bigint, b double", [(value, None) for value in (1, 2, 3, 10, None)]
    )
    assert_rows(
        features.impute_median(df, ["a", "b"]),
        [(a, 0.0) for a in (1.0, 2.0, 3.0, 10.0, 2.5)],
    )
    imputed_df = features.impute_median(df, ["a"], fit_on="a > 2")
    assert sorted(row.a for row in imputed_df.collect()) == [1, 2, 3, 6.5, 10]


def test_one_hot_encoding_keeps_all_categories_in_code_point_order(spark):
    encoded_df = features.one_hot_encode(
        make_df(spark, "agency string", [("É",), ("b.c",), ("Z",), (None,)])
    )
    assert encoded_df.columns == ["agency", "agency_Z", "agency_b.c", "agency_É"]
    expected = {
        "Z": (1.0, 0.0, 0.0),
        "b.c": (0.0, 1.0, 0.0),
        "É": (0.0, 0.0, 1.0),
        None: (0.0, 0.0, 0.0),
    }
    assert_rows(encoded_df, [(agency, *values) for agency, values in expected.items()])


@pytest.mark.parametrize("max_broadcast", [2, 100])
def test_agency_index_uses_code_point_order_regardless_of_broadcast_threshold(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(features, "MAX_BROADCAST_ROWS", max_broadcast)
    index_df, count = features.agency_index(
        make_df(spark, "agency string", [("É",), ("b",), ("Z",), ("b",), (None,)])
    )
    assert count == 3
    assert_rows(index_df, [("Z", 0), ("b", 1), ("É", 2)])


def test_generates_station_ids_only_when_missing(spark, tmp_path):
    rows = [
        {"station_id": station_id, "agency": "X"}
        for station_id in ("a", None, "b", None)
    ]
    stations_df = read_stations_with_ids(
        spark, write_tables(tmp_path, station_table=rows)
    )
    ids = {row.station_id for row in stations_df.collect()}
    assert len(ids) == 4 and {"a", "b"} < ids and None not in ids


def test_missing_indicator_column_raises(spark, tmp_path):
    stations_df = make_df(spark, STATION_TABLE_SCHEMA, []).drop("median_rent")
    with pytest.raises(MissingColumnsError, match="median_rent"):
        features.prepare_features(stations_df)
    stations_df.write.parquet(f"{tmp_path}/station_table.parquet")
    with pytest.raises(MissingColumnsError, match="median_rent"):
        jobs.prepare_features(spark, str(tmp_path))


def test_saved_encoder_applies_fitted_statistics_to_new_stations(spark, tmp_path):
    def make_station(station_id, agency, population, pct_married):
        values = {"population": population, "pct_married": pct_married}
        return {"station_id": str(station_id), "agency": agency, **values}

    train_rows = [make_station(i, "a", 10 * i, 20.0 * i) for i in (1, 2, 3, 4)] + [
        make_station(5, "b", 7, None)
    ]
    features.fit_features(make_df(spark, STATION_TABLE_SCHEMA, train_rows))[0].save(
        f"{tmp_path}/encoder"
    )

    new_rows = [
        make_station(6, "a", 30, 10.0),
        make_station(7, "a", NO_ESTIMATE_SENTINEL, None),
        make_station(8, "c", 30, 10.0),
    ]
    encoder = features.FeatureEncoder.load(spark, f"{tmp_path}/encoder")
    encoded_df = encoder.transform(make_df(spark, STATION_TABLE_SCHEMA, new_rows))
    assert_rows(
        encoded_df.select(
            "station_id",
            "population",
            "pct_married",
            "median_rent",
            encoder.agency_flags(),
        ),
        [
            ("6", 0.75, 0.1, 0.0, [1.0, 0.0]),
            ("7", 0.75, 0.5, 0.0, [1.0, 0.0]),
            ("8", 0.75, 0.1, 0.0, [0.0, 0.0]),
        ],
    )


def test_prepared_features_match_reference_sql_and_stratified_split(spark, data_dir):
    prepared_df = jobs.prepare_features(spark, data_dir)
    assert_matches_sql(
        prepared_df.drop("split"), data_dir, features_sql.UNSPLIT_FEATURES
    )

    split_rows = jobs.stratified_split(spark, data_dir).collect()
    assert_rows(
        prepared_df.select("station_id", "split"),
        [(r.station_id, r.split) for r in split_rows],
    )
    split_sizes = Counter((row.agency, row.split) for row in split_rows)
    for agency, row_count in Counter(row.agency for row in split_rows).items():
        assert (split_sizes[agency, "train"], split_sizes[agency, "validation"]) == (
            row_count * 3 // 4,
            row_count // 8,
        )


def test_leak_free_features_are_fitted_on_training_rows_only(spark, data_dir):
    actual = (
        jobs.leak_free_features(spark, data_dir)
        .toPandas()
        .set_index("station_id")
        .sort_index()
    )
    raw = (
        pd.DataFrame(read_table_rows(data_dir, "station_table"))
        .set_index("station_id")
        .sort_index()
    )
    raw = raw.replace(NO_ESTIMATE_SENTINEL, np.nan)
    train_mask = actual.split == "train"

    expected = raw[PERCENT_COLUMNS] / 100
    for name in SIZE_COLUMNS:
        expected[name] = np.nan
        for agency, values in raw[name].dropna().groupby(raw.agency):
            train_values = np.sort(
                raw[name][train_mask & (raw.agency == agency)].dropna()
            )
            if len(train_values):
                count_lt, count_le = (
                    np.searchsorted(train_values, values, side)
                    for side in ("left", "right")
                )
                expected.loc[values.index, name] = np.minimum(
                    (count_lt + count_le + 1) / 2 / len(train_values), 1
                )
    expected = expected.fillna(expected[train_mask].median()).fillna(0)
    pd.testing.assert_frame_equal(actual[INDICATORS], expected[INDICATORS], rtol=1e-12)


def test_approx_percentile_ranks_are_within_tolerance(spark, data_dir):
    _, exact_ranks = run_sql(data_dir, features_sql.PERCENTILE_RANKS)
    assert_rows(
        jobs.approx_percentile_ranks(spark, data_dir), exact_ranks, tolerance=0.002
    )


def test_approx_median_labels_are_balanced(spark, data_dir):
    labels_pdf = jobs.approx_busy_labels(spark, data_dir).toPandas()
    assert len(labels_pdf) == len(read_table_rows(data_dir, "station_table"))
    for _, group in labels_pdf.dropna(subset="avg_boardings_per_day").groupby("agency"):
        assert group.above_median.mean() <= 0.501
        assert (group.avg_boardings_per_day >= group.approx_median).mean() >= 0.499


def test_only_matching_agency_flag_is_set(spark, small_dir):
    for row in steps.agency_flag_columns(spark, small_dir).collect():
        assert row[f"agency_{row.agency}"] == sum(row[2:]) == 1


def test_prepares_features_from_pandas_csv_without_station_ids(
    spark, small_dir, tmp_path
):
    stations_pdf = pd.DataFrame(read_table_rows(small_dir, "station_table")).drop(
        columns="station_id"
    )
    stations_pdf.to_csv(tmp_path / "station_table.csv", index=False)
    prepared_df = jobs.prepare_features(spark, str(tmp_path)).drop(
        "station_id", "split"
    )
    assert_rows(
        prepared_df,
        [row[1:] for row in run_sql(small_dir, features_sql.UNSPLIT_FEATURES)[1]],
    )
