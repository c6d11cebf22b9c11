"""Check that every job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from railshed.plans import (
    census,
    census_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    inputs_sql,
    loads,
    loads_sql,
    ridership,
    ridership_sql,
    stations,
    stations_sql,
    steps,
    steps_sql,
    stops,
    stops_sql,
)
from tests.helpers import assert_matches_sql

JOB_SQL = {
    ridership.service_day_ridership: ridership_sql.SERVICE_DAY_RIDERSHIP,
    ridership.monthly_ridership: ridership_sql.MONTHLY_RIDERSHIP,
    ridership.hourly_ridership: ridership_sql.HOURLY_RIDERSHIP,
    ridership.daily_ridership: ridership_sql.DAILY_RIDERSHIP,
    ridership.wide_month_ridership: ridership_sql.WIDE_MONTH_RIDERSHIP,
    ridership.precomputed_ridership: ridership_sql.PRECOMPUTED_RIDERSHIP,
    ridership.hourly_exports_to_ridership: ridership_sql.HOURLY_EXPORT_RIDERSHIP,
    ridership.combined_ridership: ridership_sql.COMBINED_RIDERSHIP,
    ridership.busy_station_ranks: ridership_sql.BUSY_STATION_RANKS,
    ridership.top_stations_per_agency: ridership_sql.TOP_STATIONS_PER_AGENCY,
    stops.first_stop_coordinates: stops_sql.FIRST_STOP_COORDINATES,
    stops.station_name_audit: stops_sql.STATION_NAME_AUDIT,
    stops.fuzzy_station_match: stops_sql.FUZZY_STATION_MATCH,
    census.tract_profile: census_sql.TRACT_PROFILE,
    census.fill_from_neighbour_tracts: census_sql.FILLED_FROM_NEIGHBOURS,
    census.acs_value_audit: census_sql.ACS_VALUE_AUDIT,
    census.locate_tract: census_sql.LOCATE_TRACT,
    census.attach_census: census_sql.ATTACH_CENSUS,
    census.nearest_tract_fallback: census_sql.NEAREST_TRACT_FALLBACK,
    census.tract_daily_boardings: census_sql.TRACT_DAILY_BOARDINGS,
    stations.station_neighbourhoods: stations_sql.STATION_NEIGHBOURHOODS,
    stations.build_station_table: stations_sql.BUILT_STATION_TABLE,
    stations.write_station_table: stations_sql.PUBLISHED_STATION_TABLE,
    stations.nearest_station_access: stations_sql.NEAREST_STATION_ACCESS,
    stations.census_gap_reasons: stations_sql.CENSUS_GAP_REASONS,
    stations.tract_boardings_per_resident: stations_sql.TRACT_BOARDINGS_PER_RESIDENT,
    deliveries.scan_feature_pages: deliveries_sql.SAVED_PAGE_FEATURES,
    deliveries.download_resume_points: deliveries_sql.DOWNLOAD_RESUME_POINTS,
    deliveries.assemble_map_layers: deliveries_sql.ASSEMBLED_LAYERS,
    deliveries.scan_json_records: deliveries_sql.HOURLY_EXPORT_RECORDS,
    deliveries.scan_acs_replies: deliveries_sql.ACS_REPLY_ROWS,
    deliveries.quarterly_export_lines: deliveries_sql.QUARTERLY_EXPORT_LINES,
    loads.land_hourly_feed: loads_sql.LANDING_LEDGER,
    loads.merge_daily_totals: loads_sql.MERGED_DAILY_TOTALS,
    loads.weekly_ridership_backfill: loads_sql.WEEKLY_RIDERSHIP,
    loads.upsert_daily_rides: inputs_sql.CURRENT_DAILY_RIDES,
    loads.refresh_station_census: loads_sql.REFRESHED_STATION_CENSUS,
    loads.upsert_acs_estimates: loads_sql.MERGED_ACS_ESTIMATES,
    features.label_above_median: features_sql.LABEL_ABOVE_MEDIAN,
    features.percentile_ranks: features_sql.PERCENTILE_RANKS,
    features.agency_summary: features_sql.AGENCY_SUMMARY,
    features.missing_value_report: features_sql.MISSING_VALUE_REPORT,
    features.indicator_contrast: features_sql.INDICATOR_CONTRAST,
    features.indicator_rank_correlation: features_sql.INDICATOR_RANK_CORRELATION,
    evaluation.split_metrics: evaluation_sql.SPLIT_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.accuracy_by_agency: evaluation_sql.ACCURACY_BY_AGENCY,
    evaluation.metric_confidence_intervals: evaluation_sql.CONFIDENCE_INTERVALS,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    steps.feature_positions: steps_sql.FEATURE_POSITIONS,
    steps.sample_year_rides: steps_sql.SAMPLE_YEAR_RIDES,
    steps.urban_rail_months: steps_sql.URBAN_RAIL_MONTHS,
    steps.typed_hourly_rows: inputs_sql.VALID_HOURLY_ROWS,
    steps.total_service_days: ridership_sql.TOTAL_SERVICE_DAYS,
    steps.station_totals: ridership_sql.STATION_TOTALS,
    steps.boardings_per_service_day: steps_sql.BOARDINGS_PER_SERVICE_DAY,
    steps.mean_of_monthly_sums: ridership_sql.MEAN_OF_MONTHLY_SUMS,
    steps.mean_of_daily_totals: steps_sql.MEAN_OF_DAILY_TOTALS,
    steps.mean_daily_rides: steps_sql.MEAN_DAILY_RIDES,
    steps.daily_station_stops: steps_sql.DAILY_STATION_STOPS,
    steps.cleared_stations: features_sql.CLEANED_STATIONS,
    steps.complete_stations: steps_sql.COMPLETE_STATIONS,
    steps.agency_medians: steps_sql.AGENCY_MEDIANS,
    steps.agency_list: steps_sql.AGENCY_LIST,
    steps.filled_indicators: steps_sql.FILLED_INDICATORS,
    steps.feature_vectors: steps_sql.FEATURE_VECTORS,
    steps.split_log_loss: steps_sql.SPLIT_LOG_LOSS,
    steps.split_accuracy: steps_sql.SPLIT_ACCURACY,
    steps.split_f1: steps_sql.SPLIT_F1,
}


@pytest.mark.parametrize("job", JOB_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOB_SQL[job])
