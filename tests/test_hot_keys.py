"""Test salted joins and the operators that use them on skewed data where one key has half the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from railshed.operators import access, joins
from railshed.operators.catchments import catchment_population
from railshed.operators.census import join_census_records
from railshed.operators.stops import join_stop_coordinates
from railshed.operators.tract_cover import TractCover
from railshed.operators.tracts import (
    METRES_PER_DEGREE,
    get_distinct_positions,
    find_nearest_tract,
)
from railshed.plans import census, census_sql
from railshed.schemas import TRACTS_SCHEMA
from tests.geometry import make_square, make_tract
from tests.helpers import assert_matches_sql, assert_rows, final_plan, make_df, settings

NUM_ROWS = 2000
NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        yield


@pytest.fixture
def stops(spark):
    """Return skewed stops: all in one grid cell, and half with the same name and coordinates."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id AS stop_seq",
        "IF(id % 2 = 0, 0, id) AS place",
        "CAST(place AS STRING) AS station",
        "0.01D + place / 1e6 AS latitude",
        "0.01D AS longitude",
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_with_edge_case_keys_and_hot_key_limit_exceeded(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "HEAVY_ENTRIES", 4)
    keys_expr = "array(0D, -0D, DOUBLE('NaN'), NULL, 1D, 2D, 3D, 4D, DOUBLE(id))"
    skewed_df = spark.range(0, 900, 1, 4).selectExpr(
        f"{keys_expr}[INT(id % 9)] AS key", "id DIV 18 AS repeated"
    )
    lookup_df = spark.range(30).selectExpr(
        f"nullif({keys_expr}[INT(id % 9)], 2D) AS key", "id AS value"
    )
    actual_df = joins.salted_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_small_input_skips_salting_and_empty_lookup_yields_nulls(stops):
    lookup_df = stops.select("stop_seq", F.lit(1).alias("value"))
    small_df = stops.filter("stop_seq < 50")
    assert "_salt" not in final_plan(
        joins.choose_join_strategy(small_df)(small_df, lookup_df, "stop_seq", "left")
    )
    assert (
        joins.salted_join(stops, lookup_df.limit(0), "stop_seq")
        .filter("value IS NULL")
        .count()
        == NUM_ROWS
    )


def test_stop_join_distributes_hot_key_across_partitions(stops):
    stations_df = stops.groupBy("station").count()
    assert (
        max_partition_rows(joins.lookup(stops, stations_df, "station", "inner"))
        >= NUM_ROWS / 2
    )
    joined_df = join_stop_coordinates(stations_df, stops)
    assert max_partition_rows(joined_df) < NUM_ROWS / 3
    assert_rows(
        joined_df.select("stop_seq", "count"),
        [(i, 1 if i % 2 else NUM_ROWS // 2) for i in range(NUM_ROWS)],
    )


def test_census_join_distributes_hot_cell_tract_and_position_across_partitions(
    spark, stops
):
    cover = TractCover.of(
        make_df(spark, TRACTS_SCHEMA, [make_tract("1", make_square(0, 0, 0.0118))])
    ).materialized()
    assert (
        max_partition_rows(
            cover.classify(
                get_distinct_positions(stops), joins.choose_join_strategy(stops)
            )
        )
        < NUM_ROWS / 4
    )
    enriched_df = join_census_records(
        stops, cover, make_df(spark, "geoid string, census_data long", [("1", 7)])
    )
    result_pdf = enriched_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.task.value_counts().max() < NUM_ROWS / 3
    assert sorted(result_pdf.stop_seq) == list(range(NUM_ROWS))
    assert (result_pdf.census_data == 7).equals(result_pdf.place < 1800)


def test_nearest_tract_and_catchment_population_handle_skewed_points(spark, stops):
    nearby_tract_df = make_df(
        spark, TRACTS_SCHEMA, [make_tract("1", make_square(0, 0.013, 0.02))]
    )
    expected_distances = [
        (row.stop_seq, "1", (0.013 - row.latitude) * METRES_PER_DEGREE)
        for row in stops.collect()
    ]
    assert_rows(
        find_nearest_tract(stops, nearby_tract_df).select(
            "stop_seq", "geoid", "distance_m"
        ),
        expected_distances,
        1e-6,
    )

    enclosing_tract_df = make_df(
        spark, TRACTS_SCHEMA, [make_tract("1", make_square(0, 0, 0.02))]
    )
    catchment_df = catchment_population(
        stops,
        enclosing_tract_df,
        make_df(spark, "geoid string, population double", [("1", 1e4)]),
        100.0,
    )
    expected_residents = 1e4 * np.pi * (100 / METRES_PER_DEGREE / 0.02) ** 2
    assert_rows(
        catchment_df.select("stop_seq", "residents"),
        [(i, expected_residents) for i in range(NUM_ROWS)],
        1e-5,
    )


def test_nearest_station_handles_skewed_points_without_broadcast(
    spark, monkeypatch, stops
):
    monkeypatch.setattr(access, "MAX_BROADCAST_ROWS", 0)
    station_rows = [("a", "south", 0.01, 0.01), ("a", "north", 0.012, 0.01)]
    stations_df = make_df(
        spark,
        "agency string, station string, latitude double, longitude double",
        station_rows,
    )
    nearest_df = access.nearest_station(stops, stations_df, "stop_seq").select(
        "stop_seq", "station"
    )
    assert_rows(
        nearest_df,
        [(i, "north" if i % 2 and i > 1000 else "south") for i in range(NUM_ROWS)],
    )


def test_census_enrichment_matches_reference_sql_when_most_keys_are_salted(
    spark, monkeypatch, data_dir
):
    monkeypatch.setattr(joins, "TASK_ROWS", 2)
    assert_matches_sql(
        census.attach_census(spark, data_dir), data_dir, census_sql.ATTACH_CENSUS
    )
