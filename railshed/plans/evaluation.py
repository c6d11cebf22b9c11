"""Model-agnostic evaluation jobs that compute metrics from scored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railshed.operators import metrics
from railshed.sources.tables import read_table


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion matrix counts, accuracy, F1 and log loss for each split."""
    return metrics.classification_metrics(read_table(spark, data_dir, "scored"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each split."""
    return metrics.roc_auc(read_table(spark, data_dir, "scored"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under the ROC curve per split and agency, in one pass without sorting."""
    return metrics.approx_roc_auc(read_table(spark, data_dir, "scored"))


def accuracy_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test accuracy for each agency, to show where the model underperforms."""
    return metrics.accuracy_by_group(read_table(spark, data_dir, "scored"))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for accuracy and AUC, to distinguish agency differences from noise."""
    return metrics.confidence_intervals(read_table(spark, data_dir, "scored"))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each split, for choosing a decision threshold."""
    return metrics.threshold_curve(read_table(spark, data_dir, "scored"))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed outcomes in ten calibration bins."""
    return metrics.calibration_bins(read_table(spark, data_dir, "scored"))
