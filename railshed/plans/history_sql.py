"""DuckDB reference queries for the ridership time series jobs."""

from railshed.operators.wide_months import NAME_ATTRIBUTE
from railshed.plans.inputs_sql import (
    CURRENT_DAILY_RIDES,
    HOURLY_ROWS,
    PAGE_FEATURES,
    VALID_HOURLY_ROWS,
    attribute,
    decimal,
    nan_to_null_sql,
)
from railshed.plans.ridership_sql import EARLIEST_POSITION, MONTHLY_SUMS

DAILY_TOTALS = f"""
    SELECT station_complex_id, station_complex, service_date,
           coalesce(sum(ridership), 0) AS ridership, count(*) AS row_count, {EARLIEST_POSITION}
    FROM ({VALID_HOURLY_ROWS}) GROUP BY station_complex_id, station_complex, service_date
"""

HOUR_OF_DAY_PROFILE = f"""
    WITH counted AS (
        SELECT *, count(DISTINCT service_date) OVER (
                      PARTITION BY station_complex_id, station_complex) AS days
        FROM ({VALID_HOURLY_ROWS})),
    hours AS (
        SELECT station_complex_id, station_complex AS station, days,
               CAST(hour(transit_time) AS INT) AS hour_of_day, coalesce(sum(ridership), 0) AS total
        FROM counted GROUP BY ALL)
    SELECT station_complex_id, station, hour_of_day, total / days AS avg_boardings,
           1 = row_number() OVER (
               PARTITION BY station_complex_id, station ORDER BY total DESC, hour_of_day) AS is_peak
    FROM hours
"""

EXACT_ACTIVE_COMPLEXES = f"""
    SELECT service_date, CAST(hour(transit_time) AS INT) AS hour_of_day, count(*) AS row_count,
           count(DISTINCT station_complex_id) AS complex_count
    FROM ({HOURLY_ROWS}) WHERE transit_time IS NOT NULL AND station_complex_id IS NOT NULL
    GROUP BY GROUPING SETS ((service_date, hour_of_day), (service_date))
"""

CAP_HOURLY_ROWS = f"""
    SELECT record_id, published_at, transit_time, station_complex_id, station_complex, ridership,
           count(*) OVER () AS rows_available
    FROM feed_hourly
    JOIN (SELECT DISTINCT record_id, published_at, transit_time FROM ({HOURLY_ROWS}))
         USING (record_id, published_at)
    WHERE transit_time IS NOT NULL
    ORDER BY transit_time, record_id, published_at LIMIT 50000
"""

DAY_TYPE_RIDERSHIP = f"""
    WITH days AS (
        SELECT day_type_id, max(number_service_days) AS service_days
        FROM feed_service_day GROUP BY ALL),
    totals AS (
        SELECT stop_name AS station, day_type_id,
               coalesce(sum({nan_to_null_sql("total_ons")}), 0) AS total_ons
        FROM feed_service_day WHERE stop_name IS NOT NULL GROUP BY ALL)
    SELECT station, day_type_id, total_ons, service_days,
           total_ons / nullif(service_days, 0) AS avg_boardings_per_day
    FROM totals JOIN days USING (day_type_id)
"""

MONTHLY_STOP_TOTALS = f"""
    WITH months AS (SELECT * FROM ({MONTHLY_SUMS}) WHERE mode IN ('Light Rail', 'Streetcar'))
    SELECT m.*, b.avg_boardings AS year_before, m.avg_boardings / nullif(b.avg_boardings, 0) AS ratio
    FROM months m LEFT JOIN months b
      ON b.mode = m.mode AND b.station = m.station AND b.month_ = m.month_ AND b.year_ = m.year_ - 1
"""

WIDE_MONTHS_TO_ROWS = f"""
    SELECT page_id, feature_no,
           CAST(DATE '2018-06-01' + to_months(generate_subscripts(month_values, 1)::INT) AS DATE)
               AS month_start,
           layer_id, {attribute(NAME_ATTRIBUTE)} AS station,
           unnest([{decimal("v")} FOR v IN month_values]) AS avg_boardings
    FROM ({PAGE_FEATURES}) WHERE is_latest
"""

YEARLY_RIDERSHIP_CHANGE = """
    WITH years AS (
        SELECT stationname AS station, CAST(year(date) AS INT) AS service_year,
               count(DISTINCT CAST(date AS DATE)) AS day_count, avg(rides) AS avg_boardings_per_day
        FROM feed_daily WHERE stationname IS NOT NULL AND date IS NOT NULL AND rides IS NOT NULL
        GROUP BY ALL)
    SELECT y.*, b.avg_boardings_per_day AS year_before,
           y.avg_boardings_per_day / nullif(b.avg_boardings_per_day, 0) AS ratio
    FROM years y LEFT JOIN years b ON b.station = y.station AND b.service_year = y.service_year - 1
"""

REPORTING_GAPS = """
    WITH days AS (
        SELECT DISTINCT stationname AS station, CAST(date AS DATE) AS day FROM feed_daily
        WHERE stationname IS NOT NULL AND date IS NOT NULL AND rides IS NOT NULL)
    SELECT station, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY station ORDER BY day) - 1 AS gap_end,
           gap_end - day AS gap_days
    FROM days QUALIFY gap_days > 0
"""

DAILY_RIDE_OUTLIERS = f"""
    SELECT stationname AS station, service_date, rides,
           median(rides) OVER (
               PARTITION BY stationname, year(service_date), dayofweek(service_date)) AS typical_rides,
           CASE WHEN rides > 3 * typical_rides THEN 'high'
                WHEN 3 * rides < typical_rides THEN 'low' END AS direction
    FROM ({CURRENT_DAILY_RIDES}) WHERE rides IS NOT NULL
    QUALIFY typical_rides > 0 AND direction IS NOT NULL
"""
