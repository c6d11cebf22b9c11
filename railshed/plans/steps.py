"""Intermediate steps of the main jobs, exposed for debugging unexpected results."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from railshed.operators import (
    columns,
    daily,
    features,
    hourly,
    labels,
    metrics,
    monthly,
    seasonal,
    stops,
)
from railshed.operators.wide_months import NAME_ATTRIBUTE
from railshed.plans.inputs import (
    read_station_indicators,
    read_stops,
    parse_wide_month_features,
)
from railshed.schemas import BOARDINGS_COLUMN, INDICATORS
from railshed.sources.tables import read_table


def feature_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map features, before filtering, with the station table's column names."""
    features_df = parse_wide_month_features(
        read_table(spark, data_dir, "feature_pages")
    ).rows
    column_mapping = {
        NAME_ATTRIBUTE: "station",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    return columns.select_and_rename(features_df, column_mapping)


def sample_year_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily feed to the sample year used for its averages."""
    feed_df = read_table(spark, data_dir, "feed_daily")
    return columns.filter_time_range(feed_df, "date", *daily.SAMPLE_YEAR)


def urban_rail_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the monthly feed to light rail and streetcar rows."""
    feed_df = read_table(spark, data_dir, "feed_monthly")
    return columns.filter_modes(feed_df, monthly.URBAN_RAIL_MODES)


def typed_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid hourly rows with parsed timestamps and numeric columns."""
    return hourly.get_accepted_rows(read_table(spark, data_dir, "feed_hourly"))


def total_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of service days in the season, the denominator of the service-day averages."""
    return seasonal.compute_total_service_days(
        read_table(spark, data_dir, "feed_service_day")
    )


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total boardings for the season."""
    return seasonal.compute_station_totals(
        read_table(spark, data_dir, "feed_service_day")
    )


def boardings_per_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-day feed's averages before the join to stop coordinates."""
    return seasonal.compute_boardings_per_service_day(
        read_table(spark, data_dir, "feed_service_day")
    )


def mean_of_monthly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly feed's averages without the urban rail mode filter."""
    return monthly.average_monthly_sums(read_table(spark, data_dir, "feed_monthly"))


def mean_of_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly feed's averages over all days, for comparison with the single-week averages."""
    feed_df = read_table(spark, data_dir, "feed_hourly")
    return hourly.average_daily_totals(hourly.daily_totals(feed_df))


def mean_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed's averages over all years, including stations without coordinates."""
    return daily.compute_mean_daily_rides(read_table(spark, data_dir, "feed_daily"))


def daily_station_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily feed's stations to all candidate stops for their coordinates."""
    stops_df = read_stops(spark, data_dir, "daily")
    return stops.join_stop_coordinates(mean_daily_rides(spark, data_dir), stops_df)


def cleared_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station table with NaN and the "no estimate" sentinel replaced by null."""
    return columns.sentinels_to_null(read_table(spark, data_dir, "station_table"))


def complete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that have boardings and all 19 indicators, and so need no imputation."""
    return columns.drop_incomplete_rows(
        cleared_stations(spark, data_dir), [BOARDINGS_COLUMN, *INDICATORS]
    )


def agency_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's boardings with the agency median used to derive its label."""
    stations_df = cleared_stations(spark, data_dir).select(
        "station_id", "agency", BOARDINGS_COLUMN
    )
    return labels.add_group_median(stations_df)


def agency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station table's distinct agencies in sorted order."""
    return features.get_distinct_values(read_table(spark, data_dir, "station_table"))


def agency_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each station's agency into named columns."""
    stations_df = read_table(spark, data_dir, "station_table")
    return features.one_hot_encode(stations_df.select("station_id", "agency"))


def filled_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's unscaled indicators, with missing values imputed by the median."""
    stations_df = columns.sentinels_to_null(read_station_indicators(spark, data_dir))
    return features.impute_median(
        stations_df.select("station_id", *INDICATORS), INDICATORS
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's label and feature vector exactly as passed to the classifier."""
    prepared = features.prepare_features(read_station_indicators(spark, data_dir))
    return prepared.withColumn("features", vector_to_array("features")).select(
        "station_id", "label", "features"
    )


def split_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss for each split of the scored table."""
    return metrics.log_loss(read_table(spark, data_dir, "scored"))


def split_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each split of the scored table."""
    return metrics.accuracy(read_table(spark, data_dir, "scored"))


def split_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 score for each split of the scored table."""
    return metrics.binary_f1(read_table(spark, data_dir, "scored"))
