"""Tests for evaluation metrics against hand-computed and reference values."""

import math

import numpy as np
import pytest

from railshed.operators import metrics
from railshed.plans import evaluation, evaluation_sql
from railshed.schemas import SCORED_SCHEMA
from tests.helpers import NAN, assert_rows, make_df, run_sql


def make_scores_df(spark, rows, split="test"):
    return make_df(
        spark,
        SCORED_SCHEMA,
        [("id", agency, split, label, p) for agency, label, p in rows],
    )


@pytest.fixture
def scored(spark):
    rows = [("a", 1.0, 0.9), ("a", 0.0, 0.6), ("a", 1.0, 0.6), ("b", 1.0, 0.5)]
    rows += [("b", 0.0, 0.3), ("b", 0.0, 0.2), ("b", 0.0, 0.1)]
    invalid_rows = [
        ("a", None, 0.5),
        ("a", 0.5, 0.5),
        ("a", 1.0, NAN),
        ("a", 1.0, 1.1),
        ("c", 1.0, None),
    ]
    return make_scores_df(spark, rows + invalid_rows).union(
        make_scores_df(spark, rows, split=None)
    )


def test_metrics_match_hand_computed_values(scored):
    assert_rows(metrics.log_loss(scored), [("test", 0.415829)], tolerance=1e-6)
    assert_rows(metrics.accuracy(scored), [("test", 7, 5, 5 / 7)])
    assert_rows(metrics.binary_f1(scored), [("test", 2 / 3)])
    assert_rows(metrics.roc_auc(scored), [("test", 3, 4, 0.875)])
    assert_rows(
        metrics.accuracy_by_group(scored), [("a", 3, 2, 2 / 3), ("b", 4, 3, 0.75)]
    )


def test_report_has_per_split_and_per_agency_rows(scored):
    assert_rows(
        metrics.build_evaluation_report(scored),
        [
            ("test", None, 7, 2, 1, 1, 3, 5 / 7, 2 / 3, 0.875),
            ("test", "a", 3, 2, 1, 0, 0, 2 / 3, None, None),
            ("test", "b", 4, 0, 0, 1, 3, 0.75, None, None),
        ],
    )


def test_metrics_handle_single_class_and_confident_misclassification(spark):
    misclassified_df = make_scores_df(spark, [("a", 1.0, 0.0)])
    assert_rows(metrics.log_loss(misclassified_df), [("test", -math.log(1e-15))])
    assert_rows(metrics.roc_auc(misclassified_df), [("test", 1, 0, None)])
    assert_rows(
        metrics.approx_roc_auc(misclassified_df),
        [("test", agency, 1, 0, None) for agency in ("a", None)],
    )
    assert_rows(
        metrics.threshold_curve(misclassified_df),
        [("test", 0.0, 0, 0, 0.0, None, None, 0.0)],
    )
    assert_rows(
        metrics.binary_f1(make_scores_df(spark, [("a", 0.0, 0.1)])), [("test", 0.0)]
    )


def test_auc_matches_pairwise_concordance_for_near_identical_scores(spark):
    rng = np.random.default_rng(10)
    labels = rng.integers(0, 2, 6000).astype(float)
    probabilities = 1 - np.maximum(rng.normal(1 - labels, 1), 0) * 1e-12
    positives = probabilities[labels == 1]
    negatives = probabilities[labels == 0]
    expected = (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    scores_df = make_scores_df(
        spark, [("a", *row) for row in zip(labels.tolist(), probabilities.tolist())]
    )
    assert metrics.roc_auc(scores_df).first().auc == pytest.approx(expected, abs=1e-12)
    assert metrics.approx_roc_auc(scores_df).first().auc == pytest.approx(
        expected, abs=0.003
    )


def test_approx_auc_matches_reference_sql_within_tolerance(spark, data_dir):
    per_agency = run_sql(data_dir, evaluation_sql.grouped_auc_sql("split, agency"))[1]
    per_split = [
        (split, None, *rest)
        for split, *rest in run_sql(data_dir, evaluation_sql.ROC_AUC)[1]
    ]
    assert_rows(
        evaluation.approx_roc_auc(spark, data_dir),
        per_agency + per_split,
        tolerance=0.003,
    )
