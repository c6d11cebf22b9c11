"""Numeric parsing and arithmetic expressions that return null for invalid input."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName, as_column

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than any other number."""
    return F.nanvl(value, F.lit(None))


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, fraction, exponent and surrounding spaces.

    Any other string, such as ``n/a``, ``NaN`` or ``1,204``, returns null.
    """
    text = as_column(text)
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity leaves finite values unchanged and turns an overflow, such as 1e999, into NaN.
    return nan_to_null(number % math.inf)


def coerce_whole(text: ColumnOrName) -> Column:
    """Parse an integer-valued decimal: ``12`` and ``12.0`` return 12, ``12.5`` returns null."""
    text = as_column(text)
    integer_value = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(coerce_numeric(text) % 1 == 0, integer_value)


def optional_number(text: ColumnOrName, kind: str = "bigint") -> Column:
    """Parse a census value as a signed integer (``bigint``) or any decimal (``double``); return null if invalid."""
    if kind == "double":
        return coerce_numeric(text)
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return a count that is safe to use as a denominator, or null for zero and negative sentinel values."""
    count = as_column(value).try_cast("bigint")
    return F.when(count > 0, count)


def _fraction_of_total(parts: Sequence[ColumnOrName], total: ColumnOrName) -> Column:
    return reduce(operator.add, map(as_column, parts), F.lit(0.0)) / positive_or_null(
        total
    )


def share_pct(parts: Sequence[ColumnOrName], total: ColumnOrName) -> Column:
    """Return the sum of ``parts`` as an unclamped percentage of ``total``, or null if ``total`` is not positive."""
    return _fraction_of_total(parts, total) * 100


def complement_pct(parts: Sequence[ColumnOrName], total: ColumnOrName) -> Column:
    """Return the percentage of ``total`` not covered by ``parts``, or null if ``total`` is not positive."""
    return (1 - _fraction_of_total(parts, total)) * 100


def pct_to_fraction(percentage: ColumnOrName) -> Column:
    """Convert a percentage to a fraction, so that 100 becomes 1."""
    return as_column(percentage) / 100.0


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of several columns, ignoring nulls, or null if all are null."""
    non_null_values = F.array_compact(F.array(*values))
    total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(non_null_values))
