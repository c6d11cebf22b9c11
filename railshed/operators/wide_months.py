"""Transforms for the wide-format monthly feed: one map feature per station, one attribute per month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import quoted
from railshed.functions.numbers import coerce_numeric, row_mean
from railshed.operators.columns import (
    drop_incomplete_rows,
    map_columns,
    add_source_columns,
)
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.schemas import BOARDINGS_COLUMN

_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def build_fiscal_year_attributes(prefix: str, first_month: date) -> dict[str, date]:
    """Map the twelve monthly attribute names, such as ``<prefix>Jul_2018``, to their month start dates."""
    attributes = {}
    for month_offset in range(12):
        year_offset, month_index = divmod(first_month.month - 1 + month_offset, 12)
        month_start = date(first_month.year + year_offset, month_index + 1, 1)
        attributes[f"{prefix}{_MONTH_NAMES[month_index]}_{month_start.year}"] = (
            month_start
        )
    return attributes


# Source agency and the attribute names of its map layer. The dots are literal, not nested field separators.
AGENCY = "WMATA"
ID_ATTRIBUTE = "Metro_Stations.OBJECTID"
NAME_ATTRIBUTE = "Metro_Stations.Station_Name"
MONTH_ATTRIBUTES = build_fiscal_year_attributes(
    "MetrorailRidershipFY19.", date(2018, 7, 1)
)


def compute_wide_month_ridership(
    features: DataFrame,
    months: Mapping[str, date] = MONTH_ATTRIBUTES,
    name_col: str = NAME_ATTRIBUTE,
    agency: str = AGENCY,
) -> DataFrame:
    """Average each feature's parseable monthly values, dropping features with none or with missing coordinates."""
    stations = map_columns(features, list(months), coerce_numeric).select(
        F.col(quoted(name_col)).alias("station"),
        row_mean([quoted(month) for month in months]).alias(BOARDINGS_COLUMN),
        *COORDINATE_COLUMNS,
    )
    return add_source_columns(
        drop_incomplete_rows(stations, [BOARDINGS_COLUMN, *COORDINATE_COLUMNS]), agency
    )


def unpivot_months(
    features: DataFrame,
    months: Mapping[str, date] = MONTH_ATTRIBUTES,
    name_col: str = NAME_ATTRIBUTE,
) -> DataFrame:
    """Unpivot to one row per feature and month, with null for unparseable values."""
    stack_args = ", ".join(
        f"DATE '{start}', {quoted(month)}" for month, start in months.items()
    )
    unpivoted = features.selectExpr(
        "*", f"stack({len(months)}, {stack_args}) AS (month_start, month_text)"
    )
    return unpivoted.select(
        "page_id",
        "feature_no",
        "month_start",
        "layer_id",
        F.col(quoted(name_col)).alias("station"),
        coerce_numeric("month_text").alias("avg_boardings"),
    )
