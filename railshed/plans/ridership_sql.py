"""DuckDB reference queries for the ridership jobs."""

from railshed.operators.wide_months import NAME_ATTRIBUTE
from railshed.plans.deliveries_sql import HOURLY_EXPORT_RECORDS
from railshed.plans.inputs_sql import (
    PAGE_FEATURES,
    STOP_LIST,
    VALID_HOURLY_ROWS,
    attribute,
    decimal,
    nan_to_null_sql,
)
from railshed.plans.stops_sql import FIRST_STOP_COORDINATES

TOTAL_SERVICE_DAYS = """
    SELECT CAST(sum(days) AS BIGINT) AS total_service_days
    FROM (SELECT max(number_service_days) AS days FROM feed_service_day
          WHERE day_type_id IS NOT NULL GROUP BY day_type_id)
"""

STATION_TOTALS = f"""
    SELECT stop_name AS station, coalesce(sum({nan_to_null_sql("total_ons")}), 0) AS total_ons
    FROM feed_service_day WHERE stop_name IS NOT NULL GROUP BY stop_name
"""

SERVICE_DAY_RIDERSHIP = f"""
    SELECT t.station, total_ons / nullif(({TOTAL_SERVICE_DAYS}), 0) AS avg_boardings_per_day,
           latitude, longitude, 'MBTA' AS agency
    FROM ({STATION_TOTALS}) t
    LEFT JOIN ({FIRST_STOP_COORDINATES}) c ON c.station = t.station AND c.feed = 'service_day'
"""

MONTHLY_SUMS = f"""
    SELECT mode, stopname AS station, year_, month_,
           coalesce(sum({nan_to_null_sql("avgboardings")}), 0) AS avg_boardings
    FROM feed_monthly
    WHERE mode IS NOT NULL AND stopname IS NOT NULL AND month_ IS NOT NULL AND year_ IS NOT NULL
    GROUP BY ALL
"""

MEAN_OF_MONTHLY_SUMS = f"""
    SELECT mode, station, avg(avg_boardings) AS avg_boardings_per_day
    FROM ({MONTHLY_SUMS}) GROUP BY ALL
"""

MONTHLY_RIDERSHIP = f"""
    SELECT mode, stop_seq, m.station, avg_boardings_per_day, latitude, longitude, 'UTA' AS agency
    FROM ({MEAN_OF_MONTHLY_SUMS}) m
    LEFT JOIN ({STOP_LIST}) s ON s.station = m.station AND s.feed = 'monthly'
    WHERE mode IN ('Light Rail', 'Streetcar')
"""

EARLIEST_POSITION = """
    first(latitude ORDER BY transit_time, latitude) FILTER (latitude IS NOT NULL) AS latitude,
    first(longitude ORDER BY transit_time, longitude) FILTER (longitude IS NOT NULL) AS longitude
"""

HOURLY_RIDERSHIP = f"""
    SELECT station_complex_id, station_complex AS station,
           coalesce(sum(ridership), 0) / count(DISTINCT service_date) AS avg_boardings_per_day,
           {EARLIEST_POSITION}, 'NYC Subway' AS agency
    FROM ({VALID_HOURLY_ROWS})
    WHERE service_date >= DATE '2024-10-07' AND service_date < DATE '2024-10-14'
    GROUP BY station_complex_id, station_complex
"""

HOURLY_EXPORT_RIDERSHIP = f"""
    WITH feed_hourly AS (
        SELECT *, NULL AS record_id, NULL AS fare_class, NULL AS published_at FROM ({HOURLY_EXPORT_RECORDS}))
    SELECT station_complex_id, station_complex AS station,
           coalesce(sum(ridership), 0) / count(DISTINCT service_date) AS avg_boardings_per_day,
           {EARLIEST_POSITION}, 'NYC Subway' AS agency, count(DISTINCT service_date) AS day_count
    FROM ({VALID_HOURLY_ROWS}) GROUP BY station_complex_id, station_complex
"""

DAILY_RIDERSHIP = f"""
    SELECT station, avg(rides) AS avg_boardings_per_day, latitude, longitude,
           'Chicago CTA' AS agency
    FROM feed_daily JOIN ({FIRST_STOP_COORDINATES}) ON station = stationname AND feed = 'daily'
    WHERE year(date) = 2024 AND rides IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY station, latitude, longitude
"""

WIDE_MONTH_RIDERSHIP = f"""
    SELECT {attribute(NAME_ATTRIBUTE)} AS station,
           list_avg([{decimal("v")} FOR v IN month_values]) AS avg_boardings_per_day,
           latitude, longitude, 'WMATA' AS agency
    FROM ({PAGE_FEATURES})
    WHERE is_latest AND avg_boardings_per_day IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

PRECOMPUTED_RIDERSHIP = f"""
    SELECT nullif(station, '') AS station,
           {nan_to_null_sql("avg_boardings_per_day")} AS avg_boardings_per_day,
           {nan_to_null_sql("latitude")} AS latitude, {nan_to_null_sql("longitude")} AS longitude,
           'Seattle Link' AS agency, 'daily_ridership' AS dataset
    FROM feed_ready
"""

COMBINED_RIDERSHIP = f"""
    SELECT station, avg_boardings_per_day, latitude, longitude, agency, dataset
    FROM (({PRECOMPUTED_RIDERSHIP})
          UNION ALL BY NAME ({WIDE_MONTH_RIDERSHIP})
          UNION ALL BY NAME ({SERVICE_DAY_RIDERSHIP})
          UNION ALL BY NAME ({MONTHLY_RIDERSHIP})
          UNION ALL BY NAME ({HOURLY_RIDERSHIP})
          UNION ALL BY NAME ({DAILY_RIDERSHIP}))
"""

BUSY_STATION_RANKS = f"""
    SELECT station_complex_id, station, avg_boardings_per_day,
           median(avg_boardings_per_day) OVER () AS agency_median,
           avg_boardings_per_day > agency_median AS above_median,
           (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER () AS percentile_rank
    FROM ({HOURLY_RIDERSHIP})
    WINDOW ascending AS (ORDER BY avg_boardings_per_day)
"""

TOP_STATIONS_PER_AGENCY = f"""
    SELECT agency,
           CAST(row_number() OVER (
               PARTITION BY agency ORDER BY boardings DESC, station) AS INT) AS place,
           station, boardings AS avg_boardings_per_day,
           boardings / nullif(sum(boardings) OVER (PARTITION BY agency), 0) AS agency_share
    FROM (SELECT agency, station, max(avg_boardings_per_day) AS boardings
          FROM ({COMBINED_RIDERSHIP})
          WHERE station IS NOT NULL AND avg_boardings_per_day IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""
