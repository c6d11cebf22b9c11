"""Label stations by whether their boardings exceed the agency median."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.numbers import nan_to_null
from railshed.operators.joins import broadcast_if_small
from railshed.operators.ordering import compute_group_medians
from railshed.schemas import BOARDINGS_COLUMN


def _is_above(value: str, median: str) -> Column:
    return F.coalesce(nan_to_null(value) > F.col(median), F.lit(False))


def median_table(
    rows: DataFrame, value: str = BOARDINGS_COLUMN, by: str = "agency"
) -> DataFrame:
    """Build a lookup table of each group's exact median, as ``<by>_median``."""
    medians = compute_group_medians(rows, value, by).select(
        by, F.col("median").alias(f"{by}_median")
    )
    return broadcast_if_small(medians)


def add_group_median(
    rows: DataFrame, value: str = BOARDINGS_COLUMN, by: str = "agency"
) -> DataFrame:
    """Add the exact median of each row's group as ``<by>_median``."""
    return rows.join(median_table(rows, value, by), by, "left")


def label_above_median(
    rows: DataFrame,
    value: str = BOARDINGS_COLUMN,
    by: str = "agency",
    medians: DataFrame | None = None,
) -> DataFrame:
    """Add ``<by>_median`` and ``above_median``, which is false for ties and missing values.

    Pass ``medians`` to reuse a precomputed :func:`median_table`.
    """
    joined = (
        add_group_median(rows, value, by)
        if medians is None
        else rows.join(medians, by, "left")
    )
    return joined.withColumn("above_median", _is_above(value, f"{by}_median"))


def label_above_approx_median(
    rows: DataFrame,
    value: str = BOARDINGS_COLUMN,
    by: str = "agency",
    accuracy: int = 10_000,
) -> DataFrame:
    """Label rows against a single-pass ``approx_median`` with a relative rank error of ``1 / accuracy``."""
    approx_median = F.percentile_approx(nan_to_null(value), 0.5, accuracy).alias(
        "approx_median"
    )
    joined = rows.join(
        broadcast_if_small(rows.groupBy(by).agg(approx_median)), by, "left"
    )
    return joined.withColumn("above_median", _is_above(value, "approx_median"))
