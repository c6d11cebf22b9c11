"""DuckDB SQL reference queries for the intermediate steps."""

from railshed.operators.wide_months import NAME_ATTRIBUTE
from railshed.plans.evaluation_sql import SPLIT_METRICS
from railshed.plans.features_sql import (
    CLEANED_STATIONS,
    LABELLED_STATIONS,
    UNSPLIT_FEATURES,
)
from railshed.plans.inputs_sql import (
    PAGE_FEATURES,
    STOP_LIST,
    VALID_HOURLY_ROWS,
    attribute,
)
from railshed.plans.ridership_sql import EARLIEST_POSITION, SERVICE_DAY_RIDERSHIP
from railshed.schemas import BOARDINGS_COLUMN, INDICATORS

FEATURE_POSITIONS = f"""
    SELECT {attribute(NAME_ATTRIBUTE)} AS station, latitude, longitude
    FROM ({PAGE_FEATURES}) WHERE is_latest
"""

SAMPLE_YEAR_RIDES = "SELECT * FROM feed_daily WHERE year(date) = 2024"

URBAN_RAIL_MONTHS = (
    "SELECT * FROM feed_monthly WHERE mode IN ('Light Rail', 'Streetcar')"
)

BOARDINGS_PER_SERVICE_DAY = (
    f"SELECT station, {BOARDINGS_COLUMN} FROM ({SERVICE_DAY_RIDERSHIP})"
)

MEAN_OF_DAILY_TOTALS = f"""
    SELECT station_complex_id, station_complex AS station,
           coalesce(sum(ridership), 0) / count(DISTINCT service_date) AS {BOARDINGS_COLUMN},
           {EARLIEST_POSITION}, count(DISTINCT service_date) AS day_count
    FROM ({VALID_HOURLY_ROWS}) GROUP BY station_complex_id, station_complex
"""

MEAN_DAILY_RIDES = f"""
    SELECT stationname AS station, avg(rides) AS {BOARDINGS_COLUMN}
    FROM feed_daily WHERE stationname IS NOT NULL GROUP BY stationname
"""

DAILY_STATION_STOPS = f"""
    SELECT m.station, stop_seq, latitude, longitude, {BOARDINGS_COLUMN}
    FROM ({MEAN_DAILY_RIDES}) m
    LEFT JOIN ({STOP_LIST}) s ON s.station = m.station AND s.feed = 'daily'
"""

COMPLETE_STATIONS = f"""
    SELECT * FROM ({CLEANED_STATIONS})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in [BOARDINGS_COLUMN, *INDICATORS])}
"""

AGENCY_MEDIANS = f"SELECT agency, station_id, {BOARDINGS_COLUMN}, agency_median FROM ({LABELLED_STATIONS})"

AGENCY_LIST = "SELECT DISTINCT agency FROM station_table ORDER BY agency"

FILLED_INDICATORS = f"""
    SELECT station_id,
           {", ".join(f"coalesce({c}, median({c}) OVER (), 0) AS {c}" for c in INDICATORS)}
    FROM ({CLEANED_STATIONS})
"""

FEATURE_VECTORS = f"""
    SELECT station_id, label, [{", ".join(INDICATORS)}] || agency_flags AS features
    FROM ({UNSPLIT_FEATURES})
"""

SPLIT_LOG_LOSS = f"SELECT split, log_loss FROM ({SPLIT_METRICS})"

SPLIT_ACCURACY = (
    f"SELECT split, n, tp + tn AS correct_count, accuracy FROM ({SPLIT_METRICS})"
)

SPLIT_F1 = f"SELECT split, f1 FROM ({SPLIT_METRICS})"
