"""DuckDB reference queries for the evaluation jobs."""

VALID_SCORES = """
    SELECT * FROM scored
    WHERE split IS NOT NULL AND label IN (0, 1) AND probability BETWEEN 0 AND 1
      AND NOT isnan(label) AND NOT isnan(probability)
"""


def grouped_metrics_sql(group_by: str) -> str:
    """Build the SQL for each group's confusion matrix counts, accuracy, F1 and log loss."""
    return f"""
        SELECT {group_by}, count(*) AS n,
               count(*) FILTER (probability > 0.5 AND label = 1) AS tp,
               count(*) FILTER (probability > 0.5 AND label = 0) AS fp,
               count(*) FILTER (probability <= 0.5 AND label = 1) AS fn,
               count(*) FILTER (probability <= 0.5 AND label = 0) AS tn,
               (tp + tn) / n AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss
        FROM (SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS clipped
              FROM ({VALID_SCORES}))
        GROUP BY {group_by}
    """


def grouped_auc_sql(group_by: str) -> str:
    """Build the SQL for each group's exact AUC, using the rank sum of its positive rows (Mann-Whitney U)."""
    return f"""
        SELECT {group_by}, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               (sum(mean_rank * label) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
              FROM ({VALID_SCORES}) WINDOW ascending AS (PARTITION BY {group_by} ORDER BY probability))
        GROUP BY {group_by}
    """


SPLIT_METRICS = grouped_metrics_sql("split")

ROC_AUC = grouped_auc_sql("split")

ACCURACY_BY_AGENCY = f"""
    SELECT agency, n, tp + tn AS correct_count, accuracy
    FROM ({grouped_metrics_sql("agency, split")}) WHERE split = 'test'
"""

THRESHOLD_CURVE = f"""
    SELECT split, threshold, tp, fp,
           tp / nullif(positives, 0) AS true_positive_rate,
           fp / nullif(negatives, 0) AS false_positive_rate,
           tp / nullif(tp + fp, 0) AS positive_precision,
           coalesce(2 * tp / nullif(tp + fp + positives, 0), 0) AS f1
    FROM (SELECT DISTINCT split, probability AS threshold,
                 count(*) FILTER (label = 1) OVER (PARTITION BY split) AS positives,
                 count(*) FILTER (label = 0) OVER (PARTITION BY split) AS negatives,
                 positives - count(*) FILTER (label = 1) OVER ascending AS tp,
                 negatives - count(*) FILTER (label = 0) OVER ascending AS fp
          FROM ({VALID_SCORES}) WINDOW ascending AS (PARTITION BY split ORDER BY probability))
"""

CALIBRATION_BINS = f"""
    SELECT split, CAST(least(floor(10 * probability), 9) AS INT) AS bin, count(*) AS n,
           avg(probability) AS mean_probability, avg(label) AS positive_rate,
           avg(abs(probability - label)) AS mean_abs_error, avg(pow(probability - label, 2)) AS brier
    FROM ({VALID_SCORES}) GROUP BY ALL
"""

CONFIDENCE_INTERVALS = f"""
    WITH scoped AS (SELECT split, unnest([agency, NULL]) AS agency, label, probability FROM ({VALID_SCORES})),
    shares AS (
        SELECT *, (rank() OVER everyone + count(*) OVER everyone - rank() OVER class - count(*) OVER class) / 2
                  / nullif(count(*) OVER (PARTITION BY split, agency)
                           - count(*) OVER (PARTITION BY split, agency, label), 0) AS beaten
        FROM scoped
        WINDOW everyone AS (PARTITION BY split, agency ORDER BY probability),
               class AS (PARTITION BY split, agency, label ORDER BY probability)),
    groups AS (
        SELECT split, agency, count(*) AS n, avg(CAST((probability > 0.5) = (label = 1) AS INT)) AS p,
               avg(beaten) FILTER (label = 1) AS auc, 1.96::DOUBLE AS z,
               sqrt(var_samp(beaten) FILTER (label = 1) / sum(label)
                    + var_samp(beaten) FILTER (label = 0) / sum(1 - label)) AS error
        FROM shares GROUP BY split, agency)
    SELECT split, agency, n, p AS accuracy,
           (p + z * z / 2 / n - z * sqrt(p * (1 - p) / n + z * z / 4 / n / n)) / (1 + z * z / n) AS accuracy_low,
           (p + z * z / 2 / n + z * sqrt(p * (1 - p) / n + z * z / 4 / n / n)) / (1 + z * z / n) AS accuracy_high,
           auc, if(auc < z * error, 0, auc - z * error) AS auc_low,
           if(auc + z * error > 1, 1, auc + z * error) AS auc_high
    FROM groups
"""
