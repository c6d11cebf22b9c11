"""Tests for medians, percentile ranks and dataset splits against pandas and hand-computed values."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from railshed.operators import labels, ordering, splits
from railshed.operators.profiles import approx_percentile_rank
from tests.helpers import NAN, assert_rows, make_df

ROWS_SCHEMA = "id int, agency string, value double"


@pytest.fixture(scope="module")
def awkward():
    """Return groups with edge-case distributions that fixed bucket boundaries would handle poorly."""
    rng = np.random.default_rng(9)
    groups = {
        "wide": rng.standard_cauchy(3000) * 1e6,
        "narrow": 0.5 + rng.random(1001) * 1e-12,
        "tied": np.where(rng.random(2000) < 0.6, 7.0, rng.integers(0, 20, 2000)),
        "extreme": [-math.inf, -0.0, 0.0, 5e-324, 1e300, math.inf, NAN],
        "lone": [3.0],
        "empty": [NAN, NAN],
    }
    rows = [
        (agency, float(value)) for agency, values in groups.items() for value in values
    ]
    return pd.DataFrame(rows, columns=["agency", "value"])


def to_spark_df(spark, pdf):
    return make_df(spark, ROWS_SCHEMA, pdf.itertuples()).repartition(5)


def test_ties_get_average_rank_and_are_not_above_median(spark):
    df = make_df(
        spark,
        ROWS_SCHEMA,
        [(i, "a", v) for i, v in enumerate([10.0, 20.0, 20.0, 40.0, None])],
    )
    result_df = ordering.percentile_rank(
        labels.label_above_median(df, "value"), ["value"]
    )
    assert_rows(
        result_df.select("value", "agency_median", "above_median"),
        [(rank, 20.0, rank == 1) for rank in (0.25, 0.625, 0.625, 1.0, None)],
    )


def test_medians_are_exact(spark, awkward):
    expected = awkward.dropna().groupby("agency").value.agg(["median", "count"])
    medians_df = ordering.compute_group_medians(
        to_spark_df(spark, awkward), "value", "agency"
    )
    assert_rows(medians_df, expected.itertuples(), tolerance=0)


def test_ranks_are_exact(spark, awkward):
    ranks = awkward.groupby("agency").value.rank(pct=True)
    expected = [(i, None if math.isnan(rank) else rank) for i, rank in ranks.items()]
    assert_rows(
        ordering.percentile_rank(to_spark_df(spark, awkward), ["value"]).drop("agency"),
        expected,
    )


def test_unseen_values_rank_between_adjacent_reference_values(spark):
    reference_df = make_df(
        spark, ROWS_SCHEMA, [(0, "a", value) for value in (10.0, 20.0, 20.0, 40.0)]
    )
    new_rows = [
        (1, "a", 5.0),
        (2, "a", 20.0),
        (3, "a", 30.0),
        (4, "a", 99.0),
        (5, "b", 20.0),
    ]
    counts_df = ordering.value_counts(reference_df, ["value"], "agency")
    ranked_df = ordering.percentile_rank(
        make_df(spark, ROWS_SCHEMA, new_rows), ["value"], among=counts_df
    )
    assert_rows(
        ranked_df.drop("agency"),
        [(1, 0.125), (2, 0.625), (3, 0.875), (4, 1.0), (5, None)],
    )


def test_small_batch_ranks_match_between_pruned_and_full_counts(spark, awkward):
    counts_df = ordering.value_counts(to_spark_df(spark, awkward), ["value"])
    batch_pdf = pd.concat(
        [awkward[::1500], awkward[7::1500].assign(value=lambda pdf: pdf.value * 1.01)]
    )
    batch_df = to_spark_df(spark, batch_pdf)
    pruned_counts_df = ordering.ReferenceDistribution(counts_df).around(
        batch_df, ["value"]
    )
    assert pruned_counts_df.count() < counts_df.count() / 4
    actual_df, expected_df = (
        ordering.percentile_rank(batch_df, ["value"], among=reference_df)
        for reference_df in (pruned_counts_df, counts_df)
    )
    assert_rows(actual_df, expected_df.collect(), tolerance=0)


def test_approx_ranks_are_within_tolerance_and_monotonic(spark, awkward):
    non_null_pdf = awkward.dropna()
    estimates_df = approx_percentile_rank(
        to_spark_df(spark, non_null_pdf), ["value"]
    ).select("id", "value")
    result_pdf = non_null_pdf.assign(estimate=pd.Series(dict(estimates_df.collect())))
    by_agency = result_pdf.groupby("agency")
    assert (result_pdf.estimate - by_agency.value.rank(pct=True)).abs().max(
        skipna=False
    ) <= 0.002
    assert (
        result_pdf.sort_values("value")
        .groupby("agency")
        .estimate.is_monotonic_increasing.all()
    )


def test_approx_median_splits_each_group_in_half(spark, awkward):
    result_pdf = labels.label_above_approx_median(
        to_spark_df(spark, awkward), "value"
    ).toPandas()
    assert (
        result_pdf.above_median == (result_pdf.value > result_pdf.approx_median)
    ).all()
    for _, group in result_pdf.dropna(subset="value").groupby("agency"):
        (median,) = group.approx_median.unique()
        assert (
            max((group.value < median).mean(), (group.value > median).mean()) <= 0.501
        )


@pytest.fixture(scope="module")
def stations(spark):
    rows = [
        (f"{size}:{i:04d}", str(size))
        for size in (1, 7, 8, 10, 100, 2000)
        for i in range(size)
    ]
    return make_df(spark, "station_id string, agency string", rows)


def test_split_sizes_are_exact(stations):
    sizes = Counter(
        (r.agency_rows, r.split) for r in splits.stratified_split(stations).collect()
    )
    expected = {
        1: (0, 0, 1),
        7: (5, 0, 2),
        8: (6, 1, 1),
        10: (7, 1, 2),
        100: (75, 12, 13),
    }
    for agency_size, split_sizes in expected.items():
        assert (
            tuple(sizes[agency_size, split] for split in splits.SPLITS) == split_sizes
        )


def test_split_depends_on_seed_but_not_id_order_or_partitioning(stations):
    def get_assignments(df, seed):
        return dict(
            splits.stratified_split(df, seed=seed)
            .select("station_id", "split")
            .collect()
        )

    assignments = get_assignments(stations, 1)
    assert (
        assignments
        == get_assignments(stations.repartition(7), 1)
        != get_assignments(stations, 2)
    )
    assert (
        0.46
        < sum(assignments[f"2000:{i:04d}"] == "train" for i in range(1000)) / 1500
        < 0.54
    )


def test_fold_sizes_within_agency_differ_by_at_most_one(stations):
    sizes = Counter(
        (row.agency, row.fold)
        for row in splits.assign_stratified_folds(stations).collect()
    )
    for agency in {agency for agency, _ in sizes}:
        counts = [sizes[agency, fold] for fold in range(1, 6)]
        assert sum(counts) == int(agency) and max(counts) - min(counts) <= 1


def test_duplicate_rows_get_unique_deterministic_ids(spark):
    duplicates_df = spark.range(70_000).selectExpr(
        "'a' AS agency", "IF(id < 2, NULL, 'A') AS station"
    )
    ids_df = splits.add_station_id(duplicates_df)
    assert ids_df.select("station_id").distinct().count() == ids_df.count() == 70_000
    assert ids_df.exceptAll(
        splits.add_station_id(duplicates_df.repartition(3))
    ).isEmpty()


def test_reference_distribution_lookup_joins_on_bucket(spark, monkeypatch):
    df = spark.range(3000).selectExpr("'a' AS agency", "DOUBLE(id) AS size")
    distribution = ordering.ReferenceDistribution(ordering.value_counts(df, ["size"]))
    captured_dfs = []
    monkeypatch.setattr(
        ordering,
        "broadcast_if_small",
        lambda input_df: captured_dfs.append(input_df) or input_df,
    )
    assert distribution.around(df, ["size"]).count() == 3000
    plan = captured_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    (join_line,) = (line for line in plan.splitlines() if "Join " in line)
    assert "_bucket" in join_line
