"""Binary classification metrics for any DataFrame with a ``label`` (0 or 1) and a ``probability``.

Rows with any other label, a probability outside [0, 1], or a null grouping key are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import Names, as_name_list
from railshed.functions.sketches import quantile_sketch, percentile_rank_exprs
from railshed.operators.ordering import (
    compute_bucketed_counts,
    compute_cumulative_counts,
    sum_preceding_rows,
)

DECISION_THRESHOLD = 0.5

# Clip probabilities to [epsilon, 1 - epsilon] so that a confident wrong prediction has a finite loss.
LOG_LOSS_EPSILON = 1e-15


def predict_label(threshold: float = DECISION_THRESHOLD) -> Column:
    """Predict 1 where ``probability`` is strictly above the threshold, else 0."""
    return (F.col("probability") > threshold).cast("int")


def filter_valid_scores(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Keep the rows with a binary label, a probability in [0, 1] and non-null grouping keys."""
    not_null_sql = "".join(f" AND {name} IS NOT NULL" for name in as_name_list(by))
    return scored.filter(
        f"label IN (0, 1) AND probability BETWEEN 0 AND 1{not_null_sql}"
    )


def classification_metrics(
    scored: DataFrame, by: Names = "split", threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion matrix, ``accuracy``, positive-class ``f1`` and ``log_loss``.

    This is a single aggregation, so it supports both streaming and batch DataFrames.
    """
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    clipped = (
        f"least(greatest(probability, {LOG_LOSS_EPSILON}D), {1 - LOG_LOSS_EPSILON}D)"
    )
    counts = (
        filter_valid_scores(scored, by)
        .withColumn("prediction", predict_label(threshold))
        .groupBy(*as_name_list(by))
        .agg(
            F.count("*").alias("n"),
            *[
                F.expr(
                    f"count_if(prediction = {predicted} AND label = {actual}) AS {name}"
                )
                for name, (predicted, actual) in outcomes.items()
            ],
            F.expr(f"avg(-ln(IF(label = 1, {clipped}, 1 - {clipped}))) AS log_loss"),
        )
    )
    return counts.selectExpr(
        *counts.columns[:-1],
        "(tp + tn) / n AS accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        "log_loss",
    )


def log_loss(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Compute each group's mean binary cross-entropy."""
    return classification_metrics(scored, by).select(*as_name_list(by), "log_loss")


def accuracy(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Compute each group's row count, number of correct predictions and accuracy."""
    return classification_metrics(scored, by).selectExpr(
        *as_name_list(by), "n", "tp + tn AS correct_count", "accuracy"
    )


def binary_f1(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Compute each group's positive-class F1, or 0 where it is undefined."""
    return classification_metrics(scored, by).select(*as_name_list(by), "f1")


def accuracy_by_group(scored: DataFrame, by: Names = "agency") -> DataFrame:
    """Compute each group's accuracy on the test split, omitting groups with no test rows."""
    return accuracy(scored.filter("split = 'test'"), by)


def _select_class_indicators(scored: DataFrame, by: Names) -> DataFrame:
    return filter_valid_scores(scored, by).selectExpr(
        *as_name_list(by),
        "probability",
        "CAST(label AS INT) AS pos",
        "1 - CAST(label AS INT) AS neg",
    )


def roc_auc(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Compute each group's exact ``auc``, counting ties as 0.5. It is null if either class is absent.

    A positive row outranks the lower-scored negatives in its own bucket and all negatives in lower buckets.
    """
    by = as_name_list(by)
    counts = compute_bucketed_counts(
        _select_class_indicators(scored, by), by, "probability", ["pos", "neg"]
    )
    bucket_totals = counts.groupBy(*by, "_bucket").agg(
        F.expr("sum(pos) AS pos"),
        F.expr("sum(neg) AS neg"),
        F.expr("sum(pos * (neg_below + neg / 2)) AS wins"),
    )
    grouped = bucket_totals.withColumn(
        "neg_below", sum_preceding_rows("neg", by, "_bucket")
    ).groupBy(*by)
    return grouped.agg(
        F.expr("sum(pos) AS positives"),
        F.expr("sum(neg) AS negatives"),
        F.expr(
            "try_divide(sum(wins + 1D * pos * neg_below), 1D * sum(pos) * sum(neg)) AS auc"
        ),
    )


def confidence_intervals(
    scored: DataFrame, by: str = "split", within: str = "agency", z: float = 1.96
) -> DataFrame:
    """Compute accuracy and AUC confidence intervals per subgroup and per group (``within`` is null).

    Accuracy uses the Wilson score interval. AUC uses DeLong's method, based on the variance of the rows'
    placement values; its interval is null if a class has fewer than two rows. The default ``z`` gives 95%.
    """
    scopes = F.explode(
        F.array_compact(F.array(F.lit("all"), F.concat(F.lit("="), within)))
    )
    indicators = _select_class_indicators(
        scored.withColumn("scope", scopes), [by, "scope"]
    )
    placements = compute_cumulative_counts(
        indicators, [by, "scope"], "probability", ["pos", "neg"]
    ).selectExpr(
        "*",
        "try_divide(neg_below + neg / 2, neg_total) AS pos_share",
        "try_divide(pos_total - pos_below - pos / 2, pos_total) AS neg_share",
    )

    def variance_sql(label: str) -> str:
        mean, mean_square = (
            f"try_divide(sum({label} * pow({label}_share, {p})), sum({label}))"
            for p in (1, 2)
        )
        return f"IF(sum({label}) > 1, greatest({mean_square} - pow({mean}, 2), 0) / (sum({label}) - 1), NULL)"

    group_metrics = placements.groupBy(by, "scope").agg(
        F.expr("sum(pos + neg) AS n"),
        F.expr(
            f"sum(IF(probability > {DECISION_THRESHOLD}, pos, neg)) / sum(pos + neg) AS accuracy"
        ),
        F.expr("try_divide(sum(pos * pos_share), sum(pos)) AS auc"),
        F.expr(f"{z}D * sqrt({variance_sql('pos')} + {variance_sql('neg')}) AS margin"),
    )
    centre = f"(n * accuracy + {z * z / 2}D) / (n + {z * z}D)"
    half_width = (
        f"{z}D * sqrt(n * accuracy * (1 - accuracy) + {z * z / 4}D) / (n + {z * z}D)"
    )
    return group_metrics.selectExpr(
        by,
        f"IF(scope = 'all', NULL, substring(scope, 2)) AS {within}",
        "n",
        "accuracy",
        f"IF(accuracy = 0, 0, {centre} - {half_width}) AS accuracy_low",
        f"IF(accuracy = 1, 1, {centre} + {half_width}) AS accuracy_high",
        "auc",
        "IF(auc - margin < 0, 0, auc - margin) AS auc_low",
        "IF(auc + margin > 1, 1, auc + margin) AS auc_high",
    )


def threshold_curve(scored: DataFrame, by: Names = "split") -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct probability as a threshold."""
    counts = compute_cumulative_counts(
        _select_class_indicators(scored, by), by, "probability", ["pos", "neg"]
    )
    return counts.selectExpr(
        *as_name_list(by),
        "probability AS threshold",
        "pos_total - pos_below - pos AS tp",
        "neg_total - neg_below - neg AS fp",
        "try_divide(tp, pos_total) AS true_positive_rate",
        "try_divide(fp, neg_total) AS false_positive_rate",
        "try_divide(tp, tp + fp) AS positive_precision",
        "coalesce(try_divide(2 * tp, tp + fp + pos_total), 0) AS f1",
    )


def approx_roc_auc(
    scored: DataFrame, by: str = "split", within: str = "agency"
) -> DataFrame:
    """Estimate AUC to within 0.003 per subgroup and per group (``within`` is null).

    A single pass builds a quantile sketch of each class's scores. The AUC is the mean percentile rank
    of the positive sketch's values within the negative sketch.
    """
    is_positive = F.col("label") == 1
    sketches = (
        filter_valid_scores(scored, [by, within])
        .groupingSets([[by, within], [by]], by, within)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            quantile_sketch(F.when(is_positive, F.col("probability"))).alias("busy"),
            quantile_sketch(F.when(~is_positive, F.col("probability"))).alias("quiet"),
        )
    )
    return (
        sketches.selectExpr("*", "explode_outer(busy) AS score")
        .selectExpr("*", *percentile_rank_exprs("quiet", "score", "beaten"))
        .groupBy(by, within, "positives", "negatives")
        .agg(F.expr("IF(least(positives, negatives) > 0, avg(beaten), NULL) AS auc"))
    )


def calibration_bins(
    scored: DataFrame, by: Names = "split", bins: int = 10
) -> DataFrame:
    """Compare predicted probabilities with observed outcomes in equal-width bins."""
    bin_index = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast(
        "int"
    )
    error = F.col("probability") - F.col("label")
    return (
        filter_valid_scores(scored, by)
        .groupBy(*as_name_list(by), bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("positive_rate"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.avg(error * error).alias("brier"),
        )
    )


def build_evaluation_report(scored: DataFrame) -> DataFrame:
    """Report accuracy, F1 and AUC per split (``agency`` is null), and test accuracy per agency."""
    split_metrics = classification_metrics(scored).join(roc_auc(scored), "split")
    agency_metrics = classification_metrics(
        scored.filter("split = 'test'"), ["split", "agency"]
    )
    return split_metrics.unionByName(
        agency_metrics.drop("f1"), allowMissingColumns=True
    ).select("split", "agency", "n", "tp", "fp", "fn", "tn", "accuracy", "f1", "auc")
