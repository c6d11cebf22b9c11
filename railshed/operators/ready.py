"""The precomputed feed: average boardings per station, as published by the agency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railshed.operators.columns import nans_to_null, add_source_columns

AGENCY = "Seattle Link"
DATASET = "daily_ridership"


def clean_precomputed_ridership(
    feed: DataFrame, agency: str = AGENCY, dataset: str = DATASET
) -> DataFrame:
    """Replace NaN and empty strings with null and add source columns, keeping all rows and columns."""
    return add_source_columns(nans_to_null(feed).replace("", None), agency, dataset)
