"""Tests for the modelling jobs on the station tables, with model quality evaluated on held-out rows."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from railshed.model import training
from railshed.model.classifier import StationClassifier, score
from railshed.model.network import sigmoid
from railshed.plans import (
    census_sql,
    features,
    features_sql,
    modelling,
    stations_sql,
    steps_sql,
)
from railshed.schemas import INDICATORS
from railshed.sources.tables import read_table
from tests.helpers import assert_rows, run_sql, read_table_rows, write_tables


def sql_to_pandas(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def auc(scores):
    positives, negatives = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def collect_and_validate_scores(df, data_dir):
    scores = df.toPandas().set_index("station_id").sort_index()
    labels = (
        sql_to_pandas(data_dir, features_sql.LABEL_ABOVE_MEDIAN)
        .set_index("station_id")
        .sort_index()
    )
    assert (scores.label == labels.above_median).all()
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    return scores


def assert_valid_report(df, agencies, min_auc):
    report = df.toPandas()
    overall = report[report.agency.isna()].set_index("split")
    per_agency = report.dropna(subset="agency")
    sizes = pd.Series(Counter(agencies))
    assert (
        overall.n["train"] == (sizes * 3 // 4).sum() and overall.n.sum() == sizes.sum()
    )
    assert dict(zip(per_agency.agency, per_agency.n)) == dict(
        sizes - sizes * 3 // 4 - sizes // 8
    )
    confusion_cols = ["tp", "fp", "fn", "tn"]
    assert (report[confusion_cols].sum(axis=1) == report.n).all()
    assert (
        per_agency[confusion_cols].sum() == overall.loc["test", confusion_cols]
    ).all()
    assert overall.auc["test"] >= min_auc


@pytest.mark.parametrize(
    "job", [modelling.train_and_evaluate, modelling.perceptron_baseline]
)
def test_report_covers_every_station(spark, data_dir, job):
    assert_valid_report(
        job(spark, data_dir), sql_to_pandas(data_dir, "FROM station_table").agency, 0.75
    )


def test_end_to_end_pipeline_builds_report_and_resumes_without_retraining(
    spark, data_dir, tmp_path
):
    report_df = modelling.feeds_to_model_report(spark, data_dir, tmp_path)
    assert_valid_report(
        report_df,
        sql_to_pandas(data_dir, stations_sql.BUILT_STATION_TABLE).agency,
        0.70,
    )
    with mock.patch.object(
        training.ShardedDataset, "total", side_effect=AssertionError("trained again")
    ):
        resumed_df = modelling.feeds_to_model_report(
            spark, f"{tmp_path}/no-feeds", tmp_path, resume=True
        )
    assert_rows(resumed_df, report_df.collect())


def test_early_stopping_ends_twenty_rounds_after_best_round(spark, data_dir):
    history = (
        modelling.train_early_stopping(spark, data_dir).toPandas().set_index("round_no")
    )
    (best_round,) = history.index[history.is_best]
    assert best_round == history.validation_loss.idxmin() == len(history) - 20
    assert (history.kept_validation_loss == history.validation_loss.min()).all()
    assert history.validation_loss.min() < 0.62


def test_minibatch_training_reduces_learning_rate_on_plateau(spark, medium_dir):
    history = (
        modelling.train_minibatch_network(spark, medium_dir)
        .toPandas()
        .sort_values("epoch")
    )
    assert history.learning_rate.is_monotonic_decreasing
    assert history.learning_rate.iloc[0] == 0.001 > history.learning_rate.iloc[-1]
    assert history.validation_loss.min() < 0.62


def test_saved_classifier_meets_min_auc_on_test_split(spark, data_dir):
    scores = collect_and_validate_scores(
        modelling.score_stations(spark, data_dir), data_dir
    )
    assert auc(scores[scores.split == "test"]) >= 0.75
    vectors = (
        sql_to_pandas(data_dir, steps_sql.FEATURE_VECTORS)
        .set_index("station_id")
        .features
    )
    assert (scores.probability.groupby(vectors.map(tuple)).nunique() == 1).all()


def test_classifier_is_robust_to_outlier_percentages(spark, medium_dir, tmp_path):
    stations = read_table_rows(medium_dir, "station_table")
    for station in stations[::100]:
        station["pct_married"] = -2.2e7
    scores = modelling.score_stations(
        spark, write_tables(tmp_path, station_table=stations)
    ).toPandas()
    assert auc(scores[scores.split == "test"]) >= 0.8


@pytest.mark.parametrize(
    "job", [modelling.train_and_evaluate, modelling.score_stations]
)
def test_percentage_of_150_is_not_clamped_before_training(
    spark, small_dir, tmp_path, job
):
    stations = [
        station | {"pct_married": 150.0}
        for station in read_table_rows(small_dir, "station_table")
    ]
    with mock.patch.object(
        training, "train_networks", side_effect=InterruptedError
    ) as mock_train:
        with pytest.raises(InterruptedError):
            job(spark, write_tables(tmp_path, station_table=stations))
    examples = mock_train.call_args.args[0].collect()
    assert {row.features[INDICATORS.index("pct_married")] for row in examples} == {1.5}


def test_jobs_scale_to_five_thousand_agencies(spark, tmp_path):
    stations = [
        {
            "station_id": str(n),
            "agency": f"{n // 2:04d}",
            "avg_boardings_per_day": float(n % 2),
            "population": n % 2,
        }
        for n in range(10_000)
    ]
    input_dir = write_tables(tmp_path, station_table=stations)
    with mock.patch(
        "railshed.operators.features.categories_of",
        side_effect=AssertionError("fetched all agencies"),
    ):
        summary_df = features.agency_summary(spark, input_dir).select(
            "agency", "agency_index", "busy_rows"
        )
        assert_rows(summary_df, [(f"{n:04d}", n, 1) for n in range(5000)])
        assert features.leak_free_features(spark, input_dir).count() == 10_000
        assert (
            modelling.leave_agency_out(spark, input_dir)
            .filter("prediction = label")
            .count()
            == 10_000
        )
        training_config = replace(training.UNTIL_STALLED, max_rounds=3)
        classifier, prepared_df = StationClassifier.fit(
            read_table(spark, input_dir, "station_table"), training_config
        )
        vector = prepared_df.filter("station_id = '9999'").first().features
        assert (vector.size, list(vector.indices), vector[5018]) == (
            5019,
            [*range(19), 5018],
            1,
        )
        assert (
            score(classifier.network, prepared_df).filter("prediction = label").count()
            == 10_000
        )
    last_station = (
        features.prepare_features(spark, input_dir)
        .filter("station_id = '9999'")
        .first()
    )
    assert last_station.agency_flags == [0] * 4999 + [1]


def test_cross_validation_meets_min_auc_on_every_fold(spark, data_dir):
    scores = collect_and_validate_scores(
        modelling.cross_validate_classifier(spark, data_dir), data_dir
    )
    assert [auc(fold_scores) >= 0.75 for _, fold_scores in scores.groupby("fold")] == [
        True
    ] * 5


def test_leave_agency_out_meets_min_auc_on_unseen_agencies(spark, data_dir):
    scores = collect_and_validate_scores(
        modelling.leave_agency_out(spark, data_dir), data_dir
    )
    assert (
        min(
            auc(agency_scores)
            for _, agency_scores in scores.groupby("agency")
            if len(agency_scores) >= 200
        )
        >= 0.72
    )


def test_permutation_importance_ranks_every_indicator(spark, medium_dir):
    ranking = (
        modelling.permutation_importance(spark, medium_dir).orderBy("place").collect()
    )
    assert sorted(row.indicator for row in ranking) == sorted(INDICATORS)
    assert ranking[0].auc_drop > 0.01


def test_logistic_odds_ratios_match_newton_method_solution(spark, data_dir):
    examples = sql_to_pandas(data_dir, steps_sql.FEATURE_VECTORS)
    inputs = np.column_stack([examples.features.tolist(), np.ones(len(examples))])
    weights = np.zeros(inputs.shape[1])
    l2_penalty = np.diag([0.01] * (len(weights) - 1) + [0])
    for _ in range(20):
        probabilities = sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (probabilities - examples.label) / len(examples)
            + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(examples)
            + l2_penalty,
            gradient,
        )

    one_hot_names = [
        "agency_" + name
        for name in sql_to_pandas(data_dir, steps_sql.AGENCY_LIST).agency
    ]
    expected = zip([*INDICATORS, *one_hot_names, "intercept"], np.exp(weights).tolist())
    assert_rows(modelling.logistic_baseline(spark, data_dir), expected, tolerance=1e-6)


def test_regression_outperforms_agency_mean_baseline(spark, data_dir):
    predictions = modelling.boardings_regression(spark, data_dir).toPandas()
    assert np.isfinite(predictions.predicted_log).all()
    train, test = (
        predictions[predictions.split == split].dropna() for split in ("train", "test")
    )
    baseline = test.agency.map(train.groupby("agency").actual_log.mean()).fillna(
        train.actual_log.mean()
    )
    assert test.residual.abs().mean() <= 0.8 * (test.actual_log - baseline).abs().mean()


def test_scores_all_and_only_tracts_without_a_station(spark, data_dir):
    scores = (
        modelling.score_unserved_tracts(spark, data_dir).toPandas().set_index("geoid")
    )
    tract_indicators = sql_to_pandas(data_dir, census_sql.TRACT_PROFILE).set_index(
        "geoid"
    )
    served_geoids = sql_to_pandas(data_dir, stations_sql.LOCATED_STATIONS).geoid
    assert sorted(scores.index) == sorted(
        set(tract_indicators.index) - set(served_geoids)
    )
    assert scores.probability.between(0, 1).all()
    assert (
        scores.join(tract_indicators)
        .corr("spearman")
        .probability["pct_commute_by_transit"]
        >= 0.2
    )
