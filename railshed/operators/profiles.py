"""Per-agency profiling of the station table before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.functions.sketches import quantile_sketch, percentile_rank_exprs
from railshed.operators.columns import nans_to_null, sentinels_to_null
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.labels import label_above_median
from railshed.operators.ordering import (
    compute_cumulative_counts,
    compute_group_medians,
    add_row_index,
)
from railshed.schemas import BOARDINGS_COLUMN, INDICATORS, NO_ESTIMATE_SENTINEL
from railshed.session import materialize

# Each sketched column adds about 4 kB to a group's row.
_MAX_BROADCAST_SKETCHES = 5000


def _unpivot_indicators(stations: DataFrame, *id_columns: str) -> DataFrame:
    return stations.unpivot(["agency", *id_columns], INDICATORS, "indicator", "value")


def summarize_agencies(stations: DataFrame) -> DataFrame:
    """Return each agency's one-hot index and column name, row counts, median and class balance."""
    boardings = sentinels_to_null(stations.select("agency", BOARDINGS_COLUMN))
    summary = (
        label_above_median(boardings)
        .groupBy("agency")
        .agg(
            F.count("*").alias("station_rows"),
            F.count(BOARDINGS_COLUMN).alias("measured_rows"),
            F.max("agency_median").alias("median_boardings"),
            F.count_if("above_median").alias("busy_rows"),
        )
    )
    return add_row_index(
        summary.dropna(subset="agency"), "agency", "agency_index"
    ).select(
        "agency",
        F.col("agency_index").cast("int"),
        F.concat(F.lit("agency_"), "agency").alias("flag_column"),
        *summary.columns[1:],
    )


def build_missing_value_report(stations: DataFrame) -> DataFrame:
    """Report the number of values to impute and the observed median, per agency and indicator."""
    keys = ["agency", "indicator"]
    values = nans_to_null(_unpivot_indicators(stations))
    counts = values.groupBy(*keys).agg(
        F.count("*").alias("station_rows"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.count_if(F.col("value") == NO_ESTIMATE_SENTINEL).alias("no_estimate_count"),
    )
    medians = compute_group_medians(sentinels_to_null(values), "value", keys)
    return counts.join(medians, keys, "left").selectExpr(
        *counts.columns,
        "(null_count + no_estimate_count) / station_rows AS missing_share",
        "median AS median_value",
    )


def compare_indicator_medians(stations: DataFrame) -> DataFrame:
    """Compare each indicator's median between an agency's busy (above-median) and quiet stations."""
    keys = ["agency", "indicator"]
    values = _unpivot_indicators(
        label_above_median(sentinels_to_null(stations)), "above_median"
    )
    class_medians = (
        compute_group_medians(values, "value", [*keys, "above_median"])
        .groupBy(*keys)
        .agg(
            F.expr("max(value_count) FILTER (WHERE above_median) AS busy_count"),
            F.expr("max(value_count) FILTER (WHERE NOT above_median) AS quiet_count"),
            F.expr("max(median) FILTER (WHERE above_median) AS busy_median"),
            F.expr("max(median) FILTER (WHERE NOT above_median) AS quiet_median"),
        )
    )
    comparison = _build_agency_indicator_pairs(stations).join(
        class_medians, keys, "left"
    )
    return comparison.fillna(0, ["busy_count", "quiet_count"])


def _centred_rank_sql(weight: str) -> str:
    """Return SQL for a value's average rank minus the group's mean rank, using cumulative counts."""
    return f"({weight}_below + ({weight} - {weight}_total) / 2)"


def compute_indicator_rank_correlation(stations: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between each indicator and boardings, per agency.

    Only rows with both values are ranked. The correlation is null if either variable is constant.
    Boardings are sorted only once, with a separate cumulative count for each indicator.
    """
    keys = ["agency", "indicator"]
    with_boardings = sentinels_to_null(stations).dropna(subset=BOARDINGS_COLUMN)
    flag_columns = {name: f"has_{name}" for name in INDICATORS}
    with_flags = with_boardings.selectExpr(
        "*", *[f"INT({c} IS NOT NULL) AS {flag_columns[c]}" for c in flag_columns]
    )
    boarding_ranks = compute_cumulative_counts(
        with_flags, "agency", BOARDINGS_COLUMN, flag_columns.values()
    ).selectExpr(
        "agency",
        BOARDINGS_COLUMN,
        *[
            f"{_centred_rank_sql(flag_columns[c])} AS rank_for_{c}"
            for c in flag_columns
        ],
    )
    stack_args = ", ".join(
        f"'{name}', DOUBLE({name}), rank_for_{name}" for name in flag_columns
    )
    pairs = (
        materialize(
            lookup(with_boardings, boarding_ranks, ["agency", BOARDINGS_COLUMN])
        )
        .selectExpr(
            "agency",
            f"stack({len(flag_columns)}, {stack_args}) AS (indicator, value, b)",
        )
        .selectExpr("*", "1 AS n", "b * b AS bb")
    )
    indicator_rank = _centred_rank_sql("n")
    pearson_sql = f"try_divide(sum({indicator_rank} * b), sqrt(sum({indicator_rank} * {indicator_rank} * n) * sum(bb)))"
    correlations = (
        compute_cumulative_counts(pairs, keys, "value", ["n", "b", "bb"])
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS pair_count"),
            F.expr(f"round({pearson_sql}, 6) AS correlation"),
        )
    )
    return (
        _build_agency_indicator_pairs(stations)
        .join(correlations, keys, "left")
        .fillna(0, "pair_count")
    )


def _build_agency_indicator_pairs(stations: DataFrame) -> DataFrame:
    agencies = stations.select("agency").distinct()
    return agencies.withColumn("indicator", F.explode(F.lit(INDICATORS)))


def approx_percentile_rank(
    rows: DataFrame, columns: Sequence[str], by: str = "agency"
) -> DataFrame:
    """Estimate each column's percentile rank in its group to within 0.002, using two scans."""
    sketches = rows.groupBy(by).agg(
        *[quantile_sketch(name).alias(f"_{name}_sketch") for name in columns],
        *[F.count(name).alias(f"_{name}_count") for name in columns],
    )
    sketches = broadcast_if_small(sketches, _MAX_BROADCAST_SKETCHES // len(columns))

    ranked = rows
    for name in columns:
        column_sketch = sketches.selectExpr(
            by, f"_{name}_sketch AS _sketch", f"_{name}_count AS _count"
        )
        with_share = ranked.join(column_sketch, by, "left").selectExpr(
            "*", *percentile_rank_exprs("_sketch", name, "_share")
        )
        # Ranks are 1-based, so add half a row (0.5 / count) to the estimated fraction below the value.
        rank = F.expr(f"IF({name} IS NULL, NULL, least(_share + 0.5D / _count, 1))")
        ranked = with_share.withColumn(name, rank).selectExpr(*rows.columns)
    return ranked
