"""DuckDB SQL fragments for parsing raw inputs, shared by the other ``*_sql`` modules."""

from railshed.operators.wide_months import MONTH_ATTRIBUTES
from railshed.schemas import NO_ESTIMATE_SENTINEL


def decimal(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def integer(text: str) -> str:
    """Return SQL that parses a string as an optionally signed integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS BIGINT) END"


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def sentinel_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN and the "no estimate" sentinel to null."""
    return f"CASE WHEN NOT isnan({expr}) AND {expr} <> {NO_ESTIMATE_SENTINEL} THEN {expr} END"


def attribute(name: str) -> str:
    """Return SQL that extracts an attribute from the ``feature`` JSON column as a string."""
    return f"""json_extract_string(feature, '$.attributes."{name}"')"""


def json_objects_sql(body: str, path: str) -> str:
    """Return SQL that extracts the array of objects at a JSON path, or null if there is no such array."""
    document = f"CASE WHEN json_valid({body}) THEN {body} END"
    items = f"json_extract({document}, '{path}[*]')"
    return f"""
        CASE WHEN json_type({document}, '{path}') = 'ARRAY'
              AND len([item FOR item IN {items} IF json_type(item) <> 'OBJECT']) = 0
        THEN {items} END"""


HOURLY_ROWS = f"""
    SELECT *, CAST(transit_time AS DATE) AS service_date
    FROM (
        SELECT record_id, station_complex_id, station_complex,
               {decimal("latitude")} AS latitude,
               {decimal("longitude")} AS longitude,
               {decimal("ridership")} AS ridership,
               fare_class, published_at,
               CASE WHEN regexp_full_match(transit_timestamp,
                    '\\d{{4}}-\\d\\d-\\d\\dT([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d+)?')
                    THEN TRY_CAST(transit_timestamp AS TIMESTAMP) END AS transit_time
        FROM feed_hourly)
"""

VALID_HOURLY_ROWS = f"""
    SELECT * FROM ({HOURLY_ROWS})
    WHERE transit_time IS NOT NULL AND station_complex_id IS NOT NULL AND station_complex IS NOT NULL
"""

STOP_LIST = f"""
    SELECT stop_seq, feed, station,
           {nan_to_null_sql("stop_lat")} AS latitude, {nan_to_null_sql("stop_lon")} AS longitude
    FROM stops
"""

PARSED_PAGES = f"""
    SELECT * EXCLUDE (body), {json_objects_sql("body", "$.features")} AS features FROM feature_pages
"""

PAGE_FEATURES = f"""
    SELECT *,
           [{", ".join(attribute(month) for month in MONTH_ATTRIBUTES)}] AS month_values,
           CASE WHEN json_type(feature, '$.geometry.y') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(feature -> '$.geometry.y' AS DOUBLE) END AS latitude,
           CASE WHEN json_type(feature, '$.geometry.x') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(feature -> '$.geometry.x' AS DOUBLE) END AS longitude
    FROM (
        SELECT page_id, layer_id, is_latest, unnest(features) AS feature,
               result_offset + generate_subscripts(features, 1) - 1 AS feature_no
        FROM (
            SELECT *, page_id = max(page_id) OVER (PARTITION BY layer_id, result_offset) AS is_latest
            FROM ({PARSED_PAGES}) WHERE features IS NOT NULL))
"""

CURRENT_DAILY_RIDES = """
    SELECT stationname, CAST(date AS DATE) AS service_date, rides, published_at
    FROM feed_daily
    WHERE stationname IS NOT NULL AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stationname, service_date ORDER BY published_at DESC, rides DESC NULLS LAST)
"""
