"""Detect distribution drift between stored and incoming rows with the two-sample Kolmogorov-Smirnov test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.operators.columns import sentinels_to_null
from railshed.operators.ordering import compute_cumulative_counts
from railshed.schemas import INDICATORS
from railshed.session import materialize

# Large-sample critical value at the 5% significance level.
KS_CRITICAL_VALUE = 1.358

_SIDES = ("stored", "delivered")


def compute_indicator_drift(
    stored: DataFrame,
    delivered: DataFrame,
    columns: Sequence[str] = INDICATORS,
    by: str = "agency",
    critical_value: float = KS_CRITICAL_VALUE,
) -> DataFrame:
    """Compare the two samples for every group present in either, and every ``indicator`` in ``columns``.

    Null, NaN and the "no estimate" sentinel are excluded; ``stored_count`` and ``delivered_count`` count the rest.
    ``ks_distance`` is the exact maximum difference between the two empirical CDFs, and ``drifted`` indicates
    whether it is significant. Both are null if either sample is empty.
    """

    def prepare_sample(df: DataFrame, name: str) -> DataFrame:
        weights = [F.lit(int(side == name)).alias(side) for side in _SIDES]
        return sentinels_to_null(
            df.select(
                by, *[F.col(column).cast("double") for column in columns], *weights
            )
        )

    samples = materialize(
        prepare_sample(stored, "stored").unionByName(
            prepare_sample(delivered, "delivered")
        )
    )
    group_key = [by, "indicator"]
    counts = compute_cumulative_counts(
        samples.unpivot([by, *_SIDES], list(columns), "indicator", "value"),
        group_key,
        "value",
        _SIDES,
    )
    ecdfs = [
        F.expr(f"try_divide({name}_below + {name}, {name}_total)") for name in _SIDES
    ]
    distances = counts.groupBy(*group_key).agg(
        *[F.sum(name).alias(f"{name}_count") for name in _SIDES],
        F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("ks_distance"),
    )

    all_keys = (
        samples.select(by)
        .dropna()
        .distinct()
        .withColumn("indicator", F.explode(F.lit(list(columns))))
    )
    threshold = critical_value * F.expr(
        "sqrt(try_divide(1, stored_count) + try_divide(1, delivered_count))"
    )
    drift_stats = all_keys.join(distances, group_key, "left").fillna(
        0, [f"{name}_count" for name in _SIDES]
    )
    return drift_stats.withColumn("drifted", F.col("ks_distance") > threshold)
