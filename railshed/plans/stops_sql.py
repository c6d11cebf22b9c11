"""DuckDB SQL reference queries for the stop list jobs."""

from railshed.plans.inputs_sql import STOP_LIST

FIRST_STOP_COORDINATES = f"""
    SELECT feed, station, arg_min(latitude, stop_seq) AS latitude,
           arg_min(longitude, stop_seq) AS longitude, count(*) AS stop_count
    FROM ({STOP_LIST}) WHERE station IS NOT NULL GROUP BY feed, station
"""

STATION_NAME_AUDIT = f"""
    WITH names AS (
        SELECT feed, station, count(*) AS feed_rows
        FROM (SELECT 'service_day' AS feed, stop_name AS station FROM feed_service_day
              UNION ALL SELECT 'monthly', stopname FROM feed_monthly
              UNION ALL SELECT 'daily', stationname FROM feed_daily)
        WHERE station IS NOT NULL GROUP BY feed, station)
    SELECT feed, station, feed_rows, coalesce(stop_count, 0) AS stop_rows,
           CASE WHEN stop_count IS NULL THEN 'no_stop'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                WHEN stop_count > 1 THEN 'several_stops' ELSE 'one_stop' END AS status
    FROM names LEFT JOIN ({FIRST_STOP_COORDINATES}) USING (feed, station)
"""

FUZZY_STATION_MATCH = f"""
    WITH wanted AS (
        SELECT feed, station, regexp_replace(lower(station), '[^\\pL\\p{{Nd}}]', '', 'g') AS plain
        FROM ({STATION_NAME_AUDIT}) WHERE status = 'no_stop'),
    listed AS (
        SELECT feed, station, min(stop_seq) AS stop_seq,
               regexp_replace(lower(station), '[^\\pL\\p{{Nd}}]', '', 'g') AS plain
        FROM stops GROUP BY feed, station),
    pairs AS (
        SELECT w.feed, w.station, l.station AS matched_station, l.stop_seq,
               string_split(w.plain, '') AS a, string_split(l.plain, '') AS b,
               list_distinct(a || b) AS alphabet
        FROM wanted w JOIN listed l ON w.feed = l.feed AND abs(len(w.plain) - len(l.plain)) <= 2
        WHERE w.plain <> '' AND l.plain <> ''),
    best AS (
        -- DuckDB counts edits in bytes, so each pair is first respelled with one-byte letters.
        SELECT feed, station, matched_station,
               CAST(levenshtein(
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')) AS INT) AS distance
        FROM pairs WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY feed, station ORDER BY distance, stop_seq) = 1)
    SELECT wanted.feed, wanted.station, matched_station, distance, latitude, longitude
    FROM wanted LEFT JOIN best USING (feed, station)
    LEFT JOIN ({FIRST_STOP_COORDINATES}) c ON c.feed = wanted.feed AND c.station = matched_station
"""
