"""DuckDB reference queries for the deterministic feature jobs."""

from railshed.plans.inputs_sql import sentinel_to_null_sql
from railshed.schemas import (
    INDICATORS,
    NO_ESTIMATE_SENTINEL,
    PERCENT_COLUMNS,
    SIZE_COLUMNS,
    STATION_TABLE_SCHEMA,
    TEXT,
)


def _mean_rank_sql(value: str, partition_by: str) -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY {value} NULLS LAST)"
    return f"(rank() OVER {window} + count({value}) OVER {window}) / 2"


def _percentile_rank_sql(value: str) -> str:
    percentile_expr = (
        f"{_mean_rank_sql(value, 'agency')} / count({value}) OVER (PARTITION BY agency)"
    )
    return f"CASE WHEN {value} IS NOT NULL THEN {percentile_expr} END AS {value}"


def _unpivot_indicators_sql(stations_sql: str) -> str:
    double_casts = ", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in INDICATORS)
    return f"""
        SELECT * FROM (SELECT * REPLACE ({double_casts}) FROM ({stations_sql}))
        UNPIVOT INCLUDE NULLS (value FOR indicator IN ({", ".join(INDICATORS)}))
    """


CLEANED_STATIONS = f"""
    SELECT * REPLACE (
        {", ".join(f"{sentinel_to_null_sql(f.name)} AS {f.name}" for f in STATION_TABLE_SCHEMA if f.dataType != TEXT)})
    FROM station_table
"""

LABELLED_STATIONS = f"""
    SELECT *, median(avg_boardings_per_day) OVER (PARTITION BY agency) AS agency_median,
           coalesce(avg_boardings_per_day > agency_median, false) AS above_median
    FROM ({CLEANED_STATIONS})
"""

LABEL_ABOVE_MEDIAN = f"""
    SELECT station_id, agency, avg_boardings_per_day, agency_median, above_median
    FROM ({LABELLED_STATIONS})
"""

PERCENTILE_RANKS = f"""
    SELECT station_id, agency, {", ".join(map(_percentile_rank_sql, SIZE_COLUMNS))}
    FROM ({CLEANED_STATIONS})
"""

UNSPLIT_FEATURES = f"""
    SELECT station_id, agency, label,
           {", ".join(f"coalesce({c}, median({c}) OVER (), 0) AS {c}" for c in INDICATORS)},
           [CAST(name = agency AS DOUBLE) FOR name IN agencies] AS agency_flags
    FROM (SELECT station_id, agency, CAST(above_median AS DOUBLE) AS label,
                 (SELECT list(DISTINCT agency ORDER BY agency) FROM station_table) AS agencies,
                 {", ".join(map(_percentile_rank_sql, SIZE_COLUMNS))},
                 {", ".join(f"{name} / 100 AS {name}" for name in PERCENT_COLUMNS)}
          FROM ({LABELLED_STATIONS}))
"""

AGENCY_SUMMARY = f"""
    SELECT agency, CAST(row_number() OVER (ORDER BY agency) - 1 AS INT) AS agency_index,
           'agency_' || agency AS flag_column, count(*) AS station_rows,
           count(avg_boardings_per_day) AS measured_rows,
           median(avg_boardings_per_day) AS median_boardings,
           count(*) FILTER (above_median) AS busy_rows
    FROM ({LABELLED_STATIONS}) GROUP BY agency
"""

MISSING_VALUE_REPORT = f"""
    SELECT agency, indicator, count(*) AS station_rows,
           count(*) FILTER (value IS NULL OR isnan(value)) AS null_count,
           count(*) FILTER (value = {NO_ESTIMATE_SENTINEL}) AS no_estimate_count,
           (null_count + no_estimate_count) / station_rows AS missing_share,
           median({sentinel_to_null_sql("value")}) AS median_value
    FROM ({_unpivot_indicators_sql("FROM station_table")}) GROUP BY agency, indicator
"""

INDICATOR_CONTRAST = f"""
    SELECT agency, indicator,
           count(value) FILTER (above_median) AS busy_count,
           count(value) FILTER (NOT above_median) AS quiet_count,
           median(value) FILTER (above_median) AS busy_median,
           median(value) FILTER (NOT above_median) AS quiet_median
    FROM ({_unpivot_indicators_sql(LABELLED_STATIONS)}) GROUP BY agency, indicator
"""

INDICATOR_RANK_CORRELATION = f"""
    WITH cells AS ({_unpivot_indicators_sql(CLEANED_STATIONS)}),
    ranks AS (
        SELECT agency, indicator, {_mean_rank_sql("value", "agency, indicator")} AS a,
               {_mean_rank_sql("avg_boardings_per_day", "agency, indicator")} AS b
        FROM cells WHERE value IS NOT NULL AND avg_boardings_per_day IS NOT NULL)
    SELECT agency, indicator, count(a) AS pair_count,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 6) END AS correlation
    FROM (SELECT DISTINCT agency, indicator FROM cells) LEFT JOIN ranks USING (agency, indicator)
    GROUP BY agency, indicator
"""
