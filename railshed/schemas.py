"""Input table schemas and column lists shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BOARDINGS_COLUMN = "avg_boardings_per_day"

# The Census Bureau's sentinel value for "no estimate".
NO_ESTIMATE_SENTINEL = -666666666

# Line numbers to read from each ACS table, in the column order of the estimates table.
ACS_LINES = {
    "b01003": (1,),
    "b01001": (1, 3, 27, 25, 49),
    "b19013": (1,),
    "b19301": (1,),
    "b19083": (1,),
    "b25077": (1,),
    "b25064": (1,),
    "b25003": (1, 3),
    "b17001": (1, 2),
    "b15003": (1, 22, 23, 24, 25),
    "b23025": (2, 5),
    "b12001": (1, 4, 13),
    "b27010": (1, 17, 33, 50, 66),
    "b05002": (1, 13),
    "b28001": (1, 2),
    "b28002": (1, 13),
    "b08201": (1, 2),
    "b08301": (1, 10, 21),
    "b25024": (1, 4, 5, 6, 7, 8, 9),
}


def acs_variable_name(table: str, line: int) -> str:
    """Return the estimate variable name for a line of an ACS table, such as ``b25003_003e``."""
    return f"{table}_{line:03d}e"


ACS_VARIABLES = [
    acs_variable_name(table, line)
    for table, lines in ACS_LINES.items()
    for line in lines
]
GINI_VARIABLE = acs_variable_name("b19083", 1)

# Components of a tract's geoid and their widths in digits.
TRACT_CODE_WIDTHS = {"state": 2, "county": 3, "tract": 6}

# Model features whose scale differs between cities; they are ranked within each agency.
SIZE_COLUMNS = [
    "population",
    "median_household_income",
    "per_capita_income",
    "median_home_value",
    "median_rent",
]

# Model features that range from 0 to 100.
PERCENT_COLUMNS = [
    "percent_under_5",
    "pct_over_85",
    "pct_bachelors_or_higher",
    "pct_labor_force_unemployed",
    "pct_married",
    "pct_with_health_insurance",
    "pct_foreign_born",
    "pct_renter_occupied",
    "pct_with_computer",
    "pct_with_internet",
    "pct_no_vehicle_available",
    "pct_commute_by_transit",
    "pct_work_from_home",
    "pct_multi_unit_housing",
]

INDICATORS = SIZE_COLUMNS + PERCENT_COLUMNS

FEED_HOURLY = build_schema(
    record_id=LONG,
    station_complex_id=TEXT,
    station_complex=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    transit_timestamp=TEXT,
    ridership=TEXT,
    fare_class=TEXT,
    published_at=TIMESTAMP_NTZ,
)

FEED_DAILY = build_schema(
    stationname=TEXT, date=TIMESTAMP_NTZ, rides=LONG, published_at=TIMESTAMP_NTZ
)

FEED_MONTHLY = build_schema(
    stopname=TEXT,
    mode=TEXT,
    route_name=TEXT,
    month_=TEXT,
    year_=LONG,
    avgboardings=DOUBLE,
)

FEED_SERVICE_DAY = build_schema(
    stop_name=TEXT,
    route_name=TEXT,
    hour_of_day=IntegerType(),
    day_type_id=TEXT,
    number_service_days=LONG,
    total_ons=DOUBLE,
)

FEED_READY = build_schema(
    station=TEXT, avg_boardings_per_day=DOUBLE, latitude=DOUBLE, longitude=DOUBLE
)

FEATURE_PAGES = build_schema(
    page_id=LONG, layer_id=LONG, result_offset=LONG, total_count=LONG, body=TEXT
)

STOPS_SCHEMA = build_schema(
    stop_seq=LONG, feed=TEXT, station=TEXT, stop_lat=DOUBLE, stop_lon=DOUBLE
)

TRACTS_SCHEMA = build_schema(
    geoid=TEXT, rings=ArrayType(ArrayType(build_schema(x=DOUBLE, y=DOUBLE)))
)

ACS_SCHEMA = build_schema(**dict.fromkeys([*TRACT_CODE_WIDTHS, *ACS_VARIABLES], TEXT))

STATION_TABLE_SCHEMA = build_schema(
    station_id=TEXT,
    station=TEXT,
    avg_boardings_per_day=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    agency=TEXT,
    dataset=TEXT,
    population=LONG,
    median_income=LONG,
    percent_under_5=DOUBLE,
    pct_over_85=DOUBLE,
    median_household_income=LONG,
    per_capita_income=LONG,
    gini_index=DOUBLE,
    median_home_value=LONG,
    median_rent=LONG,
    **dict.fromkeys(PERCENT_COLUMNS[2:], DOUBLE),
)

SCORED_SCHEMA = build_schema(
    station_id=TEXT, agency=TEXT, split=TEXT, label=DOUBLE, probability=DOUBLE
)

INBOX_FILES_SCHEMA = build_schema(file_id=LONG, kind=TEXT, body=TEXT)

TABLE_SCHEMAS = {
    "feed_hourly": FEED_HOURLY,
    "feed_daily": FEED_DAILY,
    "feed_monthly": FEED_MONTHLY,
    "feed_service_day": FEED_SERVICE_DAY,
    "feed_ready": FEED_READY,
    "feature_pages": FEATURE_PAGES,
    "stops": STOPS_SCHEMA,
    "tracts": TRACTS_SCHEMA,
    "acs": ACS_SCHEMA,
    "station_table": STATION_TABLE_SCHEMA,
    "scored": SCORED_SCHEMA,
    "inbox_files": INBOX_FILES_SCHEMA,
}

# With an explicit schema, a missing column is read as null and would silently look like "no riders"
# or "no stop matched". All columns are therefore required, unless a subset is listed here.
REQUIRED_COLUMNS = {name: schema.names for name, schema in TABLE_SCHEMAS.items()} | {
    "feed_hourly": [
        n
        for n in FEED_HOURLY.names
        if n not in ("record_id", "fare_class", "published_at")
    ],
    "feed_daily": ["stationname", "date", "rides"],
    "feed_monthly": ["stopname", "mode", "month_", "year_", "avgboardings"],
    "feed_service_day": [
        "stop_name",
        "day_type_id",
        "number_service_days",
        "total_ons",
    ],
    "feed_ready": ["latitude", "longitude"],
    "station_table": ["agency", BOARDINGS_COLUMN, *INDICATORS],
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(present: list[str], required: list[str], source: str) -> None:
    """Raise :class:`MissingColumnsError`, naming the source and columns, if any required column is missing."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
