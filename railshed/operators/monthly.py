"""Transformations for the monthly feed of average daily boardings by stop, route and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railshed.functions.aggregates import sum_or_zero
from railshed.operators.columns import filter_modes, add_source_columns
from railshed.operators.stops import COORDINATE_COLUMNS, join_stop_coordinates
from railshed.operators.trends import add_year_over_year
from railshed.schemas import BOARDINGS_COLUMN

AGENCY = "UTA"
URBAN_RAIL_MODES = ("Light Rail", "Streetcar")


def compute_monthly_sums(feed: DataFrame) -> DataFrame:
    """Sum boardings across routes for each mode, station and month, as ``avg_boardings``."""
    keys = ["mode", "station", "year_", "month_"]
    grouped = (
        feed.withColumnRenamed("stopname", "station").dropna(subset=keys).groupBy(*keys)
    )
    return grouped.agg(sum_or_zero("avgboardings").alias("avg_boardings"))


def average_monthly_sums(feed: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the monthly sums per mode and station, over the months with data."""
    grouped = compute_monthly_sums(feed).groupBy("mode", "station")
    return grouped.agg(F.avg("avg_boardings").alias(BOARDINGS_COLUMN))


def compute_monthly_ridership(
    feed: DataFrame,
    stops: DataFrame,
    modes: Sequence[str] = URBAN_RAIL_MODES,
    agency: str = AGENCY,
) -> DataFrame:
    """Compute average daily boardings, with one row per mode, station and matching stop."""
    joined = join_stop_coordinates(
        average_monthly_sums(filter_modes(feed, modes)), stops
    )
    return add_source_columns(
        joined.select(
            "mode", "stop_seq", "station", BOARDINGS_COLUMN, *COORDINATE_COLUMNS
        ),
        agency,
    )


def compute_monthly_stop_totals(
    feed: DataFrame, modes: Sequence[str] = URBAN_RAIL_MODES
) -> DataFrame:
    """Compute each station's monthly time series with a year-over-year comparison."""
    monthly_sums = compute_monthly_sums(filter_modes(feed, modes))
    return add_year_over_year(
        monthly_sums, "avg_boardings", "year_", by=["mode", "station", "month_"]
    )
