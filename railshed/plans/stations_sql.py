"""DuckDB reference queries for the station table jobs."""

from railshed.plans.census_sql import TRACT_PROFILE, locate_tract_sql
from railshed.plans.inputs_sql import nan_to_null_sql
from railshed.plans.ridership_sql import COMBINED_RIDERSHIP
from railshed.schemas import (
    INDICATORS,
    NO_ESTIMATE_SENTINEL,
    DOUBLE,
    STATION_TABLE_SCHEMA,
    TEXT,
)

LOCATED_STATIONS = locate_tract_sql(COMBINED_RIDERSHIP)

STATION_NEIGHBOURHOODS = f"""
    SELECT * FROM ({LOCATED_STATIONS}) LEFT JOIN ({TRACT_PROFILE}) USING (geoid)
"""

BUILT_STATION_TABLE = f"""
    SELECT * EXCLUDE (geoid, percent_below_poverty) REPLACE (nullif(station, '') AS station)
    FROM ({STATION_NEIGHBOURHOODS})
"""

STATIONS_WITHOUT_NAN = f"""
    SELECT * REPLACE (
        {", ".join(f"{nan_to_null_sql(f.name)} AS {f.name}" for f in STATION_TABLE_SCHEMA if f.dataType == DOUBLE)})
    FROM station_table
"""

_TEXT_COLUMNS = [field.name for field in STATION_TABLE_SCHEMA if field.dataType == TEXT]

PUBLISHED_STATION_TABLE = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
    FROM ({STATIONS_WITHOUT_NAN})
"""

_ANY_MISSING = " OR ".join(
    f"coalesce({name} = {NO_ESTIMATE_SENTINEL}, true)" for name in INDICATORS
)

CENSUS_GAP_REASONS = f"""
    SELECT agency, reason, count(*) AS station_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY agency) AS agency_share
    FROM (SELECT agency,
                 CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                      WHEN s.geoid IS NULL THEN 'no_tract'
                      WHEN p.geoid IS NULL THEN 'no_estimates'
                      WHEN {_ANY_MISSING} THEN 'missing_value' ELSE 'complete' END AS reason
          FROM ({LOCATED_STATIONS}) s LEFT JOIN ({TRACT_PROFILE}) p ON p.geoid = s.geoid)
    GROUP BY agency, reason
"""

TRACT_BOARDINGS_PER_RESIDENT = f"""
    WITH served AS (
        SELECT geoid, count(*) AS stations, sum(boardings) AS boardings
        FROM (SELECT geoid, agency, nullif(station, ''), max(avg_boardings_per_day) AS boardings
              FROM ({LOCATED_STATIONS}) GROUP BY ALL)
        GROUP BY geoid)
    SELECT geoid, coalesce(stations, 0) AS station_count,
           coalesce(boardings, 0) AS boardings_per_day, population,
           boardings_per_day / nullif(population, 0) AS boardings_per_resident
    FROM tracts LEFT JOIN served USING (geoid)
    LEFT JOIN (SELECT * FROM ({TRACT_PROFILE}) WHERE population >= 0) USING (geoid)
"""

NEAREST_STATION_ACCESS = f"""
    WITH centres AS (
        SELECT geoid, radians(min(v.y) + max(v.y)) / 2 AS y, radians(min(v.x) + max(v.x)) / 2 AS x
        FROM (SELECT geoid, unnest(flatten(rings)) AS v FROM tracts) GROUP BY geoid),
    distances AS (
        SELECT geoid, agency, nullif(station, '') AS station,
               2 * 6371000 * asin(least(1, sqrt(pow(sin((radians(latitude) - y) / 2), 2)
                   + cos(y) * cos(radians(latitude)) * pow(sin((radians(longitude) - x) / 2), 2)))) AS metres
        FROM centres, ({COMBINED_RIDERSHIP})
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
    nearest AS (
        SELECT geoid, agency, station, if(shortest < 0.001, 0, shortest) AS distance_m
        FROM (SELECT *, min(metres) OVER (PARTITION BY geoid) AS shortest FROM distances)
        WHERE metres <= shortest + 0.001
        QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY agency, station NULLS LAST) = 1)
    SELECT geoid, agency, station, distance_m, if(population >= 0, population, NULL) AS population,
           if(pct_no_vehicle_available >= 0, pct_no_vehicle_available, NULL) AS pct_no_vehicle_available
    FROM tracts LEFT JOIN nearest USING (geoid) LEFT JOIN ({TRACT_PROFILE}) USING (geoid)
"""
