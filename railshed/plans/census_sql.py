"""DuckDB reference queries for the census jobs, written without a spatial index."""

from railshed.plans.inputs_sql import HOURLY_ROWS, STOP_LIST, decimal, integer
from railshed.schemas import (
    ACS_VARIABLES,
    GINI_VARIABLE,
    INDICATORS,
    NO_ESTIMATE_SENTINEL,
)

_ACS_NUMERIC_CASTS = ", ".join(
    f"{(decimal if name == GINI_VARIABLE else integer)(name)} AS {name}"
    for name in ACS_VARIABLES
)

TRACT_PROFILE = f"""
    SELECT geoid, b01003_001e AS population, b19013_001e AS median_income,
        (b01001_003e + b01001_027e) / nullif(greatest(b01003_001e, 0), 0) * 100 AS percent_under_5,
        (b01001_025e + b01001_049e) / nullif(greatest(b01003_001e, 0), 0) * 100 AS pct_over_85,
        b19013_001e AS median_household_income, b19301_001e AS per_capita_income,
        b19083_001e AS gini_index, b25077_001e AS median_home_value, b25064_001e AS median_rent,
        (b15003_022e + b15003_023e + b15003_024e + b15003_025e)
            / nullif(greatest(b15003_001e, 0), 0) * 100 AS pct_bachelors_or_higher,
        b23025_005e / nullif(greatest(b23025_002e, 0), 0) * 100 AS pct_labor_force_unemployed,
        (b12001_004e + b12001_013e) / nullif(greatest(b12001_001e, 0), 0) * 100 AS pct_married,
        100 - (b27010_017e + b27010_033e + b27010_050e + b27010_066e)
            / nullif(greatest(b27010_001e, 0), 0) * 100 AS pct_with_health_insurance,
        b05002_013e / nullif(greatest(b05002_001e, 0), 0) * 100 AS pct_foreign_born,
        b25003_003e / nullif(greatest(b25003_001e, 0), 0) * 100 AS pct_renter_occupied,
        b28001_002e / nullif(greatest(b28001_001e, 0), 0) * 100 AS pct_with_computer,
        100 - b28002_013e / nullif(greatest(b28002_001e, 0), 0) * 100 AS pct_with_internet,
        b08201_002e / nullif(greatest(b08201_001e, 0), 0) * 100 AS pct_no_vehicle_available,
        b08301_010e / nullif(greatest(b08301_001e, 0), 0) * 100 AS pct_commute_by_transit,
        b08301_021e / nullif(greatest(b08301_001e, 0), 0) * 100 AS pct_work_from_home,
        (b25024_004e + b25024_005e + b25024_006e + b25024_007e + b25024_008e + b25024_009e)
            / nullif(greatest(b25024_001e, 0), 0) * 100 AS pct_multi_unit_housing,
        b17001_002e / nullif(greatest(b17001_001e, 0), 0) * 100 AS percent_below_poverty
    FROM (SELECT DISTINCT state || county || tract AS geoid, {_ACS_NUMERIC_CASTS} FROM acs)
"""

FILLED_FROM_NEIGHBOURS = f"""
    WITH own AS (
        SELECT geoid, {", ".join(f"nullif({name}::DOUBLE, {NO_ESTIMATE_SENTINEL}) AS {name}" for name in INDICATORS)}
        FROM tracts LEFT JOIN ({TRACT_PROFILE}) USING (geoid)),
    corners AS (SELECT geoid, unnest(flatten(rings), recursive := true) FROM tracts),
    pairs AS (
        SELECT DISTINCT a.geoid, b.geoid AS neighbour FROM corners a JOIN corners b USING (x, y)
        WHERE a.geoid <> b.geoid),
    around AS (
        SELECT pairs.geoid, count(*) AS neighbours, {", ".join(f"median({name}) AS {name}" for name in INDICATORS)}
        FROM pairs JOIN own ON own.geoid = neighbour GROUP BY pairs.geoid)
    SELECT geoid, coalesce(neighbours, 0) AS neighbour_count,
           {" + ".join(f"(own.{n} IS NULL AND around.{n} IS NOT NULL)::INT" for n in INDICATORS)} AS filled_count,
           {", ".join(f"coalesce(own.{name}, around.{name}) AS {name}" for name in INDICATORS)}
    FROM own LEFT JOIN around USING (geoid)
"""

ACS_VALUE_AUDIT = f"""
    WITH cells AS (
        SELECT state, variable, coalesce(trim(text, ' '), '') = '' AS blank,
               CASE WHEN variable = '{GINI_VARIABLE}' THEN {decimal("text")}
                    ELSE {integer("text")} END AS number
        FROM (SELECT DISTINCT * FROM acs)
        UNPIVOT INCLUDE NULLS (text FOR variable IN ({", ".join(ACS_VARIABLES)})))
    SELECT state, variable, count(*) AS tract_count,
           count(*) FILTER (blank) AS missing_count,
           count(*) FILTER (NOT blank AND number IS NULL) AS unreadable_count,
           count(*) FILTER (number = {NO_ESTIMATE_SENTINEL}) AS no_estimate_count,
           count(*) FILTER (number < 0 AND number <> {NO_ESTIMATE_SENTINEL}) AS other_negative_count,
           count(*) FILTER (number = 0) AS zero_count,
           count(*) FILTER (number > 0) AS positive_count
    FROM cells GROUP BY ALL
"""

TRACT_EDGES = """
    SELECT geoid, low.x AS x1, low.y AS y1, high.x AS x2, high.y AS y2
    FROM (SELECT geoid, if(a.y <= b.y, a, b) AS low, if(a.y <= b.y, b, a) AS high
          FROM (SELECT geoid, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
                FROM (SELECT geoid, unnest(rings) AS ring FROM tracts)))
"""


def locate_tract_sql(points_sql: str) -> str:
    """Build the point-in-polygon SQL that adds ``geoid`` to a query with ``latitude`` and ``longitude``."""
    return f"""
        WITH points AS ({points_sql}),
        containing AS (
            SELECT latitude, longitude, geoid
            FROM (SELECT DISTINCT latitude, longitude FROM points)
            JOIN ({TRACT_EDGES}) ON y1 <= latitude AND latitude < y2
            WHERE longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
            GROUP BY ALL HAVING count(*) % 2 = 1)
        SELECT points.*, geoid FROM points
        LEFT JOIN (SELECT latitude, longitude, min(geoid) AS geoid FROM containing GROUP BY ALL)
             USING (latitude, longitude)
    """


LOCATE_TRACT = f"SELECT stop_seq, geoid FROM ({locate_tract_sql(STOP_LIST)})"

ATTACH_CENSUS = f"""
    SELECT * EXCLUDE (latitude, longitude)
    FROM ({locate_tract_sql(STOP_LIST)}) LEFT JOIN ({TRACT_PROFILE}) USING (geoid)
"""

NEAREST_TRACT_FALLBACK = f"""
    WITH outside AS (
        SELECT stop_seq, latitude, longitude, 111195 * cos(radians(latitude)) AS east
        FROM ({locate_tract_sql(STOP_LIST)})
        WHERE geoid IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180),
    distances AS (
        SELECT stop_seq, geoid,
               (x1 - longitude) * east AS px, (y1 - latitude) * 111195 AS py,
               (x2 - x1) * east AS dx, (y2 - y1) * 111195 AS dy,
               least(greatest(-(px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t,
               sqrt(pow(px + t * dx, 2) + pow(py + t * dy, 2)) AS metres
        FROM outside JOIN ({TRACT_EDGES}) ON y1 <= latitude + 0.01 AND y2 >= latitude - 0.01),
    closest AS (
        SELECT stop_seq, geoid, min(metres) OVER (PARTITION BY stop_seq) AS shortest
        FROM distances QUALIFY shortest <= 1000 AND metres <= shortest + 0.001)
    SELECT stop_seq, min(geoid) AS geoid, min(if(shortest < 0.001, 0, shortest)) AS distance_m
    FROM outside LEFT JOIN closest USING (stop_seq) GROUP BY stop_seq
"""

TRACT_DAILY_BOARDINGS = f"""
    SELECT geoid, service_date, coalesce(sum(ridership), 0) AS ridership, count(*) AS row_count,
           count(DISTINCT station_complex_id) AS complex_count
    FROM ({locate_tract_sql(HOURLY_ROWS)}) WHERE service_date IS NOT NULL GROUP BY geoid, service_date
"""
