"""DuckDB reference queries for the final state of the stored tables after all loads."""

from railshed.plans.census_sql import TRACT_PROFILE
from railshed.plans.deliveries_sql import ACS_REPLY_ROWS
from railshed.plans.inputs_sql import HOURLY_ROWS, VALID_HOURLY_ROWS
from railshed.plans.ridership_sql import EARLIEST_POSITION
from railshed.plans.stations_sql import LOCATED_STATIONS

LANDING_LEDGER = f"""
    SELECT CASE WHEN transit_time IS NULL THEN 'bad_time'
                WHEN station_complex_id IS NULL OR station_complex IS NULL THEN 'no_station'
                ELSE 'accepted' END AS status,
           service_date, count(*) AS row_count, count(*) - count(ridership) AS null_ridership,
           coalesce(sum(ridership), 0) AS ridership
    FROM ({HOURLY_ROWS}) GROUP BY status, service_date
"""

MERGED_DAILY_TOTALS = f"""
    SELECT station_complex_id, station_complex, service_date,
           coalesce(sum(ridership), 0) AS ridership, count(*) AS row_count,
           max(published_at) AS last_published_at
    FROM ({VALID_HOURLY_ROWS}) GROUP BY station_complex_id, station_complex, service_date
"""

WEEKLY_RIDERSHIP = f"""
    SELECT CAST(date_trunc('week', service_date) AS DATE) AS week_start,
           station_complex_id, station_complex AS station,
           coalesce(sum(ridership), 0) / count(DISTINCT service_date) AS avg_boardings_per_day,
           {EARLIEST_POSITION}, 'NYC Subway' AS agency, count(DISTINCT service_date) AS day_count
    FROM ({VALID_HOURLY_ROWS}) GROUP BY week_start, station_complex_id, station_complex
"""

MERGED_ACS_ESTIMATES = f"""
    WITH stored AS (
        SELECT DISTINCT state || county || tract AS geoid, * EXCLUDE (state, county, tract) FROM acs),
    winners AS (
        SELECT * EXCLUDE (row_no) FROM ({ACS_REPLY_ROWS})
        QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY file_id DESC, row_no DESC) = 1)
    SELECT geoid, if(geoid IN (SELECT geoid FROM stored), 'updated', 'inserted') AS action,
           * EXCLUDE (geoid)
    FROM winners
    UNION ALL BY NAME
    SELECT 'kept' AS action, * FROM stored ANTI JOIN winners USING (geoid)
"""

REFRESHED_STATION_CENSUS = f"""
    WITH merged AS MATERIALIZED ({MERGED_ACS_ESTIMATES})
    SELECT s.* EXCLUDE (geoid) REPLACE (nullif(station, '') AS station),
           p.* EXCLUDE (geoid, percent_below_poverty), s.geoid, file_id
    FROM ({LOCATED_STATIONS}) s
    LEFT JOIN (WITH acs AS (SELECT geoid AS state, '' AS county, '' AS tract, * EXCLUDE (geoid) FROM merged)
               {TRACT_PROFILE}) p ON p.geoid = s.geoid
    LEFT JOIN merged ON merged.geoid = s.geoid
"""
