"""Top-k row selection, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.schemas import BOARDINGS_COLUMN

_MAX_MERGED_PARTITIONS = 64
_SKETCH_ACCURACY = 1000


def take_first_rows(df: DataFrame, limit: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows in ascending order.

    The leading sort column must be numeric or temporal and contain no nulls. Spark's built-in top-k
    sends ``limit`` rows from every partition to a single task, so this first filters out rows that
    cannot be in the result and caps the number of partitions.
    """
    leading_col = order_by[0]
    fractions = [0.5**power for power in range(10, -1, -1)]
    # Collect the cutoffs as strings, because a Python datetime would be converted to the local time zone.
    quantiles_expr = F.percentile_approx(leading_col, fractions, _SKETCH_ACCURACY).cast(
        "array<string>"
    )
    total_rows, quantiles = df.agg(F.count("*"), quantiles_expr).first()
    for fraction, cutoff in zip(fractions, quantiles or []):
        if (fraction - 2 / _SKETCH_ACCURACY) * total_rows > limit:
            df = df.filter(
                F.col(leading_col)
                <= F.lit(cutoff).cast(df.schema[leading_col].dataType)
            )
            break
    if total_rows > limit * _MAX_MERGED_PARTITIONS:
        df = df.repartition(_MAX_MERGED_PARTITIONS)
    return df.orderBy(*order_by).limit(limit)


def get_top_stations(stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agency's ``top_n`` stations by boardings, with their rank (``place``) and ``agency_share``.

    Stations are deduplicated by name within each agency, keeping the highest average.
    """
    deduplicated = (
        stations.dropna(subset=["station", BOARDINGS_COLUMN])
        .groupBy("agency", "station")
        .agg(F.max(BOARDINGS_COLUMN).alias(BOARDINGS_COLUMN))
    )
    totals = deduplicated.groupBy("agency").agg(
        F.sum(BOARDINGS_COLUMN).alias("agency_total")
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all of an agency's rows.
    rank_window = Window.partitionBy("agency").orderBy(
        F.desc(BOARDINGS_COLUMN), "station"
    )
    ranked = deduplicated.withColumn("place", F.row_number().over(rank_window))
    top_stations = ranked.filter(F.col("place") <= top_n)
    share = F.try_divide(BOARDINGS_COLUMN, "agency_total").alias("agency_share")
    return top_stations.join(totals, "agency").select(
        "agency", "place", "station", BOARDINGS_COLUMN, share
    )
