"""Year-over-year comparisons of time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railshed.functions.columns import Names, as_name_list


def add_year_over_year(
    df: DataFrame, value_col: str, year_col: str, by: Names
) -> DataFrame:
    """Add ``year_before`` and ``ratio`` to a time series with one row per group and year.

    Both are null if the previous year is missing; values from earlier years are not carried forward.
    """
    window = Window.partitionBy(*as_name_list(by)).orderBy(year_col)
    is_consecutive = F.lag(year_col).over(window) + 1 == F.col(year_col)
    lagged = df.withColumn(
        "year_before", F.when(is_consecutive, F.lag(value_col).over(window))
    )
    return lagged.withColumn("ratio", F.try_divide(value_col, "year_before"))
