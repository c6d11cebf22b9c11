"""Feature engineering and data profiling jobs for the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railshed.operators import features, labels, profiles, splits
from railshed.operators.columns import sentinels_to_null
from railshed.operators.ordering import percentile_rank
from railshed.plans.inputs import read_stations_with_ids, read_station_indicators
from railshed.schemas import BOARDINGS_COLUMN, INDICATORS, SIZE_COLUMNS

_EXAMPLE_COLUMNS = ["station_id", "agency", "label", "split", *INDICATORS]


def _read_station_values(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    stations = read_stations_with_ids(spark, data_dir)
    return sentinels_to_null(stations.select("station_id", "agency", *columns))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinels with null, label, rank, scale, one-hot encode agencies, impute and split."""
    encoder, prepared = features.fit_features(read_station_indicators(spark, data_dir))
    return prepared.select(*_EXAMPLE_COLUMNS, encoder.agency_flags())


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare features using training set statistics only, to prevent leakage from held-out rows."""
    prepared = features.prepare_features(
        read_station_indicators(spark, data_dir), leak_free=True
    )
    return prepared.selectExpr(*_EXAMPLE_COLUMNS)


def label_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station by whether its boardings exceed the agency median."""
    labelled = labels.label_above_median(
        _read_station_values(spark, data_dir, BOARDINGS_COLUMN)
    )
    return labelled.select(
        "station_id", "agency", BOARDINGS_COLUMN, "agency_median", "above_median"
    )


def approx_busy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stations against an approximate agency median, which takes fewer passes than the exact median."""
    labelled = labels.label_above_approx_median(
        _read_station_values(spark, data_dir, BOARDINGS_COLUMN)
    )
    return labelled.select(
        "station_id", "agency", BOARDINGS_COLUMN, "approx_median", "above_median"
    )


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize population, incomes, home values and rents to percentile ranks within each agency."""
    return percentile_rank(
        _read_station_values(spark, data_dir, *SIZE_COLUMNS), SIZE_COLUMNS
    )


def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`percentile_ranks` with quantile sketches, without shuffling the station rows."""
    return profiles.approx_percentile_rank(
        _read_station_values(spark, data_dir, *SIZE_COLUMNS), SIZE_COLUMNS
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split stations into training, validation and test sets, stratified by agency."""
    assignments = splits.stratified_split(_read_station_values(spark, data_dir))
    return assignments.select("station_id", "agency", "agency_rows", "split")


def agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the agencies in encoding order, with their station count, median boardings and class balance."""
    return profiles.summarize_agencies(
        _read_station_values(spark, data_dir, BOARDINGS_COLUMN)
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per agency and feature, the share of values that are missing and will be imputed."""
    return profiles.build_missing_value_report(read_station_indicators(spark, data_dir))


def indicator_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare indicator medians between each agency's high- and low-ridership stations."""
    return profiles.compare_indicator_medians(read_station_indicators(spark, data_dir))


def indicator_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between each indicator and boardings, per agency."""
    return profiles.compute_indicator_rank_correlation(
        read_station_indicators(spark, data_dir)
    )
