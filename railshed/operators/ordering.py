"""Exact medians, ranks and cumulative counts within groups of any size.

A per-group window or ``median`` would process the largest group in a single task. Instead, values
are first range-partitioned into buckets of similar size. Only the distinct values within a bucket
are sorted, and the totals of the preceding buckets provide its offset.

These operators trigger Spark jobs and scan their input more than once. Materialize any input that
is expensive to compute or non-deterministic, such as floating-point sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.columns import Names, as_name_list, quoted
from railshed.functions.sketches import (
    quantile_sketch,
    sketch_search_exprs,
    sketch_size,
)
from railshed.operators.joins import (
    broadcast_if_small,
    has_at_most_n_rows,
    lookup,
    skew_aware_lookup,
)
from railshed.session import materialize

MIN_BUCKET_BITS = 6
MAX_BUCKET_BITS = 12
MAX_BROADCAST_RANKS = 200_000

# Each partition produces a quantile sketch, and a single task has to merge them all.
_MAX_MERGED_SKETCHES = 2048


def choose_bucket_bits(df: DataFrame) -> int:
    """Return log2 of a bucket count large enough to spread one group across all shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(MIN_BUCKET_BITS, num_partitions.bit_length() + 1), MAX_BUCKET_BITS)


def _cuts(rows: DataFrame, value: str) -> list[float]:
    """Collect approximate quantiles as bucket boundaries; they affect load balance but not results."""
    bucket_bits = choose_bucket_bits(rows)
    sketch = quantile_sketch(F.col(value).cast("double"), bucket_bits)
    (boundaries,) = rows.coalesce(_MAX_MERGED_SKETCHES).agg(sketch).first()
    return boundaries or [0] * sketch_size(bucket_bits)


def _add_bucket(df: DataFrame, value: str, boundaries: Sequence[float]) -> DataFrame:
    """Add a ``_bucket`` column: the number of ``boundaries`` less than or equal to the value."""
    literals = ", ".join(f"'{boundary}'" for boundary in boundaries)
    return (
        df.withColumn("_cuts", F.expr(f"CAST(array({literals}) AS ARRAY<DOUBLE>)"))
        .selectExpr(
            "*",
            *sketch_search_exprs(
                "_cuts", f"<= {value}", "_bucket", len(boundaries).bit_length()
            ),
        )
        .selectExpr(*map(quoted, df.columns), "_bucket")
    )


def sum_preceding_rows(
    weight: str, partition_by: Sequence[str], order_by: str
) -> Column:
    """Sum ``weight`` over the preceding rows of a window partition, which must be bounded in size."""
    window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return F.expr(f"sum({weight}) OVER ({window_spec}) - {weight}")


def compute_bucketed_counts(
    rows: DataFrame, by: Names, value: str, weights: Names
) -> DataFrame:
    """Sum the ``weights`` per group and distinct value, and add the value's ``_bucket``.

    Each weight ``w`` also gets ``w_below``: its sum over the smaller values in the same bucket.
    Rows with a missing value or group key are dropped.
    """
    by, weights = as_name_list(by), as_name_list(weights)
    rows = rows.dropna(subset=[*by, value])
    counts = rows.groupBy(*by, value).agg(*[F.sum(w).alias(w) for w in weights])
    preceding_sums = {
        f"{w}_below": sum_preceding_rows(w, [*by, "_bucket"], value) for w in weights
    }
    return _add_bucket(counts, value, _cuts(rows, value)).withColumns(preceding_sums)


def compute_cumulative_counts(
    rows: DataFrame, by: Names, value: str, weights: Names
) -> DataFrame:
    """Return :func:`compute_bucketed_counts` with group-wide ``w_below`` and ``w_total`` columns."""
    by, weights = as_name_list(by), as_name_list(weights)
    bucket_keys = [*by, "_bucket"]
    counts = compute_bucketed_counts(rows, by, value, weights)
    bucket_totals = counts.groupBy(*bucket_keys).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        *[sum_preceding_rows(w, by, "_bucket").alias(f"{w}_offset") for w in weights],
        *[F.sum(w).over(Window.partitionBy(*by)).alias(f"{w}_total") for w in weights],
    )
    # Both sides have every key. Other join types add null filters, which stop them from reusing one aggregation.
    return counts.join(offsets, bucket_keys, "full").selectExpr(
        *by,
        value,
        *weights,
        *[f"{w}_offset + {w}_below AS {w}_below" for w in weights],
        *[f"{w}_total" for w in weights],
    )


def get_values_at_ranks(
    rows: DataFrame,
    by: Names,
    value: str,
    ranks: Mapping[str, Column],
    bucket: Column | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's values at the given ascending ranks, without sorting the whole group.

    ``ranks`` maps output column names to 1-based ranks, as expressions of ``group_rows``, which is
    also returned. An out-of-range rank yields null. Only buckets containing a requested rank are
    shuffled. ``bucket`` optionally supplies an order-preserving bucket number known in advance,
    and ``weight`` names a column holding the number of rows that each row represents.
    """
    by = as_name_list(by)
    bucket_keys = [*by, "_bucket"]
    rows = rows.dropna(subset=[*by, value])
    if bucket is None:
        rows = _add_bucket(rows, value, _cuts(rows, value))
    else:
        rows = rows.withColumn("_bucket", bucket)

    count_expr = (F.sum(weight) if weight else F.count("*")).alias("count")
    offset = F.col("_before")
    row_count = F.col("count")
    rank_conditions = {
        name: (offset < rank) & (rank <= offset + row_count)
        for name, rank in ranks.items()
    }
    target_buckets = (
        rows.groupBy(*bucket_keys)
        .agg(count_expr)
        .withColumn("_before", sum_preceding_rows("count", by, "_bucket"))
        .withColumn("group_rows", F.sum(row_count).over(Window.partitionBy(*by)))
        .filter(F.array_contains(F.array(*rank_conditions.values()), True))
        .drop("count")
    )
    return (
        lookup(rows, broadcast_if_small(target_buckets), bucket_keys, "inner")
        .groupBy(*bucket_keys, "_before", "group_rows", value)
        .agg(count_expr)
        .withColumn("_before", offset + sum_preceding_rows("count", bucket_keys, value))
        .groupBy(*by, "group_rows")
        .agg(
            *[
                F.max(F.when(condition, F.col(value))).alias(name)
                for name, condition in rank_conditions.items()
            ]
        )
    )


def compute_group_medians(
    rows: DataFrame, value: str, by: Names, weight: str | None = None
) -> DataFrame:
    """Compute each group's exact ``median`` and ``value_count``.

    For an even count, the two middle values are averaged. Null and NaN are ignored, and groups
    with no values are omitted.
    """
    middle_ranks = {
        "lower": F.expr("(group_rows + 1) DIV 2"),
        "upper": F.expr("group_rows DIV 2 + 1"),
    }
    numeric_rows = rows.withColumn(value, F.col(value).cast("double"))
    return get_values_at_ranks(
        numeric_rows, by, value, middle_ranks, weight=weight
    ).selectExpr(
        *as_name_list(by), "(lower + upper) / 2 AS median", "group_rows AS value_count"
    )


def build_rank_table(
    rows: DataFrame,
    columns: Sequence[str],
    by: Names = "agency",
    among: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``percentile`` and count ``n`` for each group, ``column`` and ``value``.

    ``among`` is the :func:`value_counts` of a reference dataset to rank against, such as the training
    set. An unseen value is ranked halfway between its neighbours, with the percentile capped at 1.
    """
    by = as_name_list(by)
    unpivoted = _unpivot_columns(rows, columns, by).withColumn(
        "n", F.lit(1 if among is None else 0)
    )
    if among is not None:
        unpivoted = unpivoted.unionByName(among)
    percentile_sql = "IF(n_total > 0, least((n_below + (n + 1) / 2) / n_total, 1D), NULL) AS percentile"
    counts = compute_cumulative_counts(unpivoted, [*by, "column"], "value", "n")
    return materialize(counts.selectExpr(*by, "column", "value", "n", percentile_sql))


def apply_ranks(
    rows: DataFrame, rank_table: DataFrame, columns: Sequence[str], by: Names = "agency"
) -> DataFrame:
    """Replace each column with its ``percentile`` from the :func:`build_rank_table` output for these rows.

    The rows are shuffled at most once. A small rank table is broadcast. With a large one, multiple
    columns are unpivoted, joined and pivoted back, and the most frequent values use a broadcast join.
    """
    by = as_name_list(by)
    is_small = has_at_most_n_rows(rank_table, MAX_BROADCAST_RANKS)
    if is_small or len(columns) == 1:
        ranked = rows
        for name in columns:
            value_sql = f"CAST(value AS {dict(rows.dtypes)[name]}) AS {name}"
            column_ranks = rank_table.filter(F.col("column") == name).selectExpr(
                *by, value_sql, "percentile AS _rank", "n AS _ties"
            )
            if is_small:
                ranked = lookup(
                    ranked, F.broadcast(column_ranks.drop("_ties")), [*by, name]
                )
            else:
                ranked = skew_aware_lookup(
                    ranked, column_ranks, [*by, name], "_rank", "_ties"
                )
            ranked = ranked.drop(name).withColumnRenamed("_rank", name)
    else:
        rows_with_id = materialize(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        typed_value = F.col("value").cast(rank_table.schema["value"].dataType)
        unpivoted = (
            _unpivot_columns(rows_with_id, columns, ["_row", *by])
            .dropna()
            .withColumn("value", typed_value)
        )
        row_ranks = (
            skew_aware_lookup(
                unpivoted, rank_table, [*by, "column", "value"], "percentile", "n"
            )
            .groupBy("_row")
            .agg(
                *[
                    F.expr(f"max(IF(column = '{name}', percentile, NULL)) AS {name}")
                    for name in columns
                ]
            )
        )
        ranked = rows_with_id.drop(*columns).join(row_ranks, "_row", "left")
    return ranked.selectExpr(*map(quoted, rows.columns))


def percentile_rank(
    rows: DataFrame,
    columns: Sequence[str],
    by: Names = "agency",
    among: DataFrame | None = None,
) -> DataFrame:
    """Replace each column with its ascending rank in the group divided by the group's value count.

    Ranks are 1-based, ties get their average rank, and missing values stay null.
    """
    return apply_ranks(rows, build_rank_table(rows, columns, by, among), columns, by)


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Names = "agency"
) -> DataFrame:
    """Return the frequency ``n`` of each non-missing ``value`` per group and ``column``."""
    unpivoted = _unpivot_columns(rows, columns, as_name_list(by)).dropna()
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))


class ReferenceDistribution:
    """Bucketed, materialized :func:`value_counts` for ranking small batches efficiently."""

    def __init__(self, counts: DataFrame, by: Names = "agency") -> None:
        self._by = as_name_list(by)
        self._bucket_key = [*self._by, "column", "_bucket"]
        self._cuts = _cuts(counts, "value")
        self._counts = materialize(_add_bucket(counts, "value", self._cuts))
        bucket_stats = (
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
        )
        self._buckets = materialize(
            self._counts.groupBy(*self._bucket_key).agg(*bucket_stats)
        )

    def around(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return compacted counts that produce the same ranks for ``rows``.

        Each bucket that does not overlap the batch's values is collapsed to one row. Values are
        bucketed by binary search, so only each bucket's min and max are shuffled, not the values.
        """
        bucketed_values = _add_bucket(
            _unpivot_columns(rows, columns, self._by), "value", self._cuts
        )
        ranges = bucketed_values.groupBy(*self._bucket_key).agg(
            F.min("value").alias("least"), F.max("value").alias("most")
        )
        overlaps = ranges.join(self._buckets, self._bucket_key).filter(
            "least <= high AND most >= low"
        )
        matched_buckets = broadcast_if_small(overlaps.select(self._bucket_key))
        collapsed_counts = self._buckets.join(
            matched_buckets, self._bucket_key, "left_anti"
        ).withColumnRenamed("low", "value")
        detailed_counts = self._counts.join(
            matched_buckets, self._bucket_key, "left_semi"
        )
        return detailed_counts.unionByName(collapsed_counts.drop("high")).drop(
            "_bucket"
        )


def add_row_index(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a 0-based row index ordered by a unique column, sorting only within range partitions."""
    partitioned = materialize(
        rows.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1
    )
    return partitioned.withColumn(
        name, F.lit(offsets)[F.col("_range")].cast("long") + local_index
    ).drop("_range")


def _unpivot_columns(
    rows: DataFrame, columns: Sequence[str], by: list[str]
) -> DataFrame:
    # Without the aliases, Spark does not recognize both sides of a self-join as the same unpivoted data.
    return rows.unpivot(
        [F.col(name).alias(name) for name in by], list(columns), "column", "value"
    )
