"""Aggregate functions with the null handling that the ridership metrics rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName, as_column
from railshed.functions.numbers import nan_to_null


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum values, ignoring null and NaN. A group with no values returns 0, so downstream averages include it."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value ordered by ``order_by``, breaking ties by the smallest value.

    Unlike ``first``, the result is deterministic regardless of row order or partitioning.
    """
    value = as_column(value)
    candidate = F.struct(as_column(order_by).alias("position"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]
