"""Row-level transformations: renaming, tagging, filtering and normalising missing values."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import quoted
from railshed.schemas import NO_ESTIMATE_SENTINEL


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from ``mapping``'s keys to its values, and drop all others."""
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items()]
    )


def add_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Predicate pushdown inlines an ordinary column's expression once per reference in the filter.
    Spark does not inline generator output, so this explodes a single-element array.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def map_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to each of ``columns``, which must all have the same type.

    The function appears in the plan once rather than once per column, which keeps wide tables
    quick to plan and their generated code small enough for the JVM to compile.
    """
    values = F.expr(f"array({', '.join(map(quoted, columns))})")
    mapped = add_column_evaluated_once(
        df, "_mapped", F.transform(values, lambda value: func(value))
    )
    mapped_exprs = {name: f"_mapped[{i}]" for i, name in enumerate(columns)}
    return mapped.selectExpr(
        *[f"{mapped_exprs.get(c, quoted(c))} AS {quoted(c)}" for c in df.columns]
    )


def add_source_columns(
    df: DataFrame, agency: str, dataset: str | None = None
) -> DataFrame:
    """Tag every row with its source ``agency`` and, optionally, ``dataset``."""
    tagged = df.withColumn("agency", F.lit(agency))
    return tagged if dataset is None else tagged.withColumn("dataset", F.lit(dataset))


def filter_time_range(
    df: DataFrame, column: str, start: date, end: date | None
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive, or unbounded if ``None``).

    The column is compared without a cast, so the filter is pushed down to the file scan. This also
    works for ISO timestamp strings, since they sort chronologically.
    """

    def to_literal(bound: date) -> Column:
        return F.lit(bound.isoformat()).cast(df.schema[column].dataType)

    filtered = df.filter(F.col(column) >= to_literal(start))
    return filtered if end is None else filtered.filter(F.col(column) < to_literal(end))


def filter_modes(df: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Keep rows whose ``mode`` exactly matches one of ``modes``."""
    return df.filter(F.col("mode").isin(list(modes)))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``columns`` is null or NaN."""
    return df.dropna(subset=[quoted(name) for name in columns])


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.replace(math.nan, None, float_columns) if float_columns else df


def empty_to_null(df: DataFrame, column: str) -> DataFrame:
    """Replace empty strings with null in one column, as a CSV round trip does."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit("")))


def sentinels_to_null(
    df: DataFrame, sentinels: Sequence[int] = (NO_ESTIMATE_SENTINEL,)
) -> DataFrame:
    """Replace NaN and the missing-value ``sentinels`` with null in every numeric column."""
    return nans_to_null(df).replace(list(sentinels), None)


def union_feeds(feeds: Iterable[DataFrame | None]) -> DataFrame:
    """Union feeds by column name, keeping duplicate rows and skipping any feed that is ``None``."""
    available = [feed for feed in feeds if feed is not None]
    if not available:
        raise ValueError("No ridership feed is available")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), available)
