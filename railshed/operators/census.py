"""Derive census tract demographic indicators from raw ACS estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.numbers import (
    INTEGER_PATTERN,
    coerce_numeric,
    complement_pct,
    optional_number,
    share_pct,
)
from railshed.operators.columns import map_columns
from railshed.operators.joins import choose_join_strategy, lookup
from railshed.operators.tract_cover import TractCover
from railshed.operators.tracts import join_by_position, find_containing_tracts
from railshed.schemas import (
    ACS_VARIABLES,
    GINI_VARIABLE,
    NO_ESTIMATE_SENTINEL,
    STATION_TABLE_SCHEMA,
    TRACT_CODE_WIDTHS,
    acs_variable_name,
)

# Indicators that map directly to a single ACS variable.
PLAIN_INDICATORS = {
    "population": "b01003_001e",
    "median_income": "b19013_001e",
    "median_household_income": "b19013_001e",
    "per_capita_income": "b19301_001e",
    "gini_index": GINI_VARIABLE,
    "median_home_value": "b25077_001e",
    "median_rent": "b25064_001e",
}

# Percentages, as (ACS table, lines summed for the numerator, denominator variable).
RATIO_INDICATORS = {
    "percent_under_5": ("b01001", (3, 27), "b01003_001e"),
    "pct_over_85": ("b01001", (25, 49), "b01003_001e"),
    "pct_renter_occupied": ("b25003", (3,), "b25003_001e"),
    "percent_below_poverty": ("b17001", (2,), "b17001_001e"),
    "pct_bachelors_or_higher": ("b15003", (22, 23, 24, 25), "b15003_001e"),
    "pct_labor_force_unemployed": ("b23025", (5,), "b23025_002e"),
    "pct_married": ("b12001", (4, 13), "b12001_001e"),
    "pct_foreign_born": ("b05002", (13,), "b05002_001e"),
    "pct_with_computer": ("b28001", (2,), "b28001_001e"),
    "pct_no_vehicle_available": ("b08201", (2,), "b08201_001e"),
    "pct_commute_by_transit": ("b08301", (10,), "b08301_001e"),
    "pct_work_from_home": ("b08301", (21,), "b08301_001e"),
    "pct_multi_unit_housing": ("b25024", (4, 5, 6, 7, 8, 9), "b25024_001e"),
}

# Percentages for which the ACS reports the complement, e.g. the number of uninsured people.
COMPLEMENT_INDICATORS = {
    "pct_with_health_insurance": ("b27010", (17, 33, 50, 66), "b27010_001e"),
    "pct_with_internet": ("b28002", (13,), "b28002_001e"),
}

_INDICATOR_NAMES = [*PLAIN_INDICATORS, *RATIO_INDICATORS, *COMPLEMENT_INDICATORS]
STATION_CENSUS_COLUMNS = [
    name for name in STATION_TABLE_SCHEMA.names if name in _INDICATOR_NAMES
]
PROFILE_COLUMNS = [*STATION_CENSUS_COLUMNS, "percent_below_poverty"]


def add_geoid(acs: DataFrame) -> DataFrame:
    """Concatenate the state, county and tract codes into ``geoid``, unless that column already exists."""
    return (
        acs
        if "geoid" in acs.columns
        else acs.withColumn("geoid", F.concat(*TRACT_CODE_WIDTHS))
    )


def get_state_code(geoid_col: str) -> Column:
    """Return the state code prefix of a tract's ``geoid``, or "none" if it is null."""
    return F.coalesce(
        F.substring(geoid_col, 1, TRACT_CODE_WIDTHS["state"]), F.lit("none")
    )


def _build_indicator_expr(name: str) -> Column:
    if name in PLAIN_INDICATORS:
        return F.col(PLAIN_INDICATORS[name])
    formula = share_pct if name in RATIO_INDICATORS else complement_pct
    table, lines, denominator = (RATIO_INDICATORS | COMPLEMENT_INDICATORS)[name]
    return formula([acs_variable_name(table, line) for line in lines], denominator)


def compute_tract_indicators(acs: DataFrame) -> DataFrame:
    """Derive the 22 indicators, one row per ``geoid``.

    An unparseable value or a non-positive denominator nulls only the indicators that use it.
    The "no estimate" sentinel is kept in plain indicators and must be cleared before modelling.
    """
    integer_variables = [name for name in ACS_VARIABLES if name != GINI_VARIABLE]
    parsed = map_columns(add_geoid(acs), integer_variables, optional_number).withColumn(
        GINI_VARIABLE, optional_number(GINI_VARIABLE, "double")
    )
    indicators = parsed.select(
        "geoid", *[_build_indicator_expr(name).alias(name) for name in PROFILE_COLUMNS]
    )
    return indicators.dropDuplicates(["geoid"])


def get_tract_population(acs: DataFrame) -> DataFrame:
    """Return each tract's ``population``, excluding nulls and negative sentinel values."""
    population = optional_number(PLAIN_INDICATORS["population"])
    tracts = add_geoid(acs).groupBy("geoid").agg(F.max(population).alias("population"))
    return tracts.filter("population >= 0")


def build_census_records(acs: DataFrame) -> DataFrame:
    """Return one row per ``geoid`` with its indicators in a ``census_data`` struct."""
    return compute_tract_indicators(acs).select(
        "geoid", F.struct(*PROFILE_COLUMNS).alias("census_data")
    )


def flatten_census(df: DataFrame, column: str = "census_data") -> DataFrame:
    """Flatten the census struct into top-level columns; a null struct yields all nulls."""
    return df.select("*", f"{column}.*").drop(column)


def join_census_records(
    points: DataFrame, tracts: DataFrame | TractCover, records: DataFrame
) -> DataFrame:
    """Add each point's ``geoid`` and that tract's record from :func:`build_census_records`, if any.

    The records are joined to the distinct positions, so the points themselves are shuffled only once.
    """
    join = choose_join_strategy(points)
    enriched_positions = join(
        find_containing_tracts(points, tracts, join), records, "geoid", "left"
    )
    return join_by_position(points, enriched_positions, join)


def enrich_with_census(
    points: DataFrame, tracts: DataFrame | TractCover, acs: DataFrame
) -> DataFrame:
    """Add ``geoid`` and the 22 indicators to any table with ``latitude`` and ``longitude``.

    No rows are dropped or duplicated. Values are null if no tract matches or the tract has no estimates.
    """
    return flatten_census(
        join_census_records(points, tracts, build_census_records(acs))
    )


def revise_census(stations: DataFrame, replies: DataFrame) -> DataFrame:
    """Update each station's census columns from the latest ACS response for its ``geoid``.

    Stations store that response's ``file_id`` and ``row_no``, so older data never overwrites newer data.
    """
    version_columns = ["file_id", "row_no"]
    stations = stations.unionByName(
        replies.select(version_columns).limit(0), allowMissingColumns=True
    )
    latest = (
        replies.groupBy("geoid")
        .agg(F.max(F.struct(*version_columns)).alias("source"))
        .select("geoid", "source.*")
    )
    update_columns = [*STATION_CENSUS_COLUMNS, *version_columns]
    indicators = compute_tract_indicators(
        replies.join(latest, ["geoid", *version_columns], "left_semi")
    ).join(latest, "geoid")
    joined = lookup(
        stations,
        indicators.select("geoid", F.struct(*update_columns).alias("reply")),
        "geoid",
    )
    is_newer = F.expr(
        "reply IS NOT NULL AND (reply.file_id, reply.row_no) >= (file_id, row_no)"
    )
    updates = {
        name: F.when(is_newer, F.col("reply")[name]).otherwise(F.col(name))
        for name in update_columns
    }
    return joined.withColumns(updates).select(stations.columns)


def audit_acs_values(acs: DataFrame) -> DataFrame:
    """Count tracts per state and variable by value category: missing, unparseable, sentinel, zero, etc."""
    unpivoted = acs.distinct().unpivot("state", ACS_VARIABLES, "variable", "text")
    is_parseable = (F.col("variable") == GINI_VARIABLE) | F.col("text").rlike(
        INTEGER_PATTERN
    )
    unpivoted = unpivoted.withColumns(
        {
            "value": F.when(is_parseable, coerce_numeric("text")),
            "blank": F.expr("coalesce(trim(text), '') = ''"),
        }
    )
    categories = {
        "missing": "blank",
        "unreadable": "NOT blank AND value IS NULL",
        "no_estimate": f"value = {NO_ESTIMATE_SENTINEL}",
        "other_negative": f"value < 0 AND value != {NO_ESTIMATE_SENTINEL}",
        "zero": "value = 0",
        "positive": "value > 0",
    }
    return unpivoted.groupBy("state", "variable").agg(
        F.count("*").alias("tract_count"),
        *[
            F.count_if(F.expr(condition)).alias(f"{name}_count")
            for name, condition in categories.items()
        ],
    )
