"""Tests for the query plan and session properties the jobs need to scale on a cluster."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from railshed import session
from railshed.operators.clusters import cluster_stops
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.ordering import compute_bucketed_counts, percentile_rank
from railshed.operators.stops import join_stop_coordinates
from railshed.operators.tract_grid import TractGrid
from railshed.operators.tracts import locate_tract, find_edges_within_radius
from railshed.plans import census, deliveries, evaluation, features, ridership
from railshed.schemas import TRACTS_SCHEMA
from railshed.sources.csv_files import parse_stop_lists
from railshed.sources.feature_pages import parse_feature_pages
from railshed.sources.json_records import parse_json_records
from railshed.sources.tables import read_table
from tests.geometry import make_square, make_tract
from tests.helpers import assert_rows, final_plan, make_df, settings

# Makes Spark treat a few thousand rows as too large to broadcast or to process in one task.
LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def crowded_stops(spark):
    """Return a skewed stops DataFrame in which half the rows share a name and coordinates."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS stop_seq",
        "IF(id % 2 = 0, 0, id % 1000) AS place",
        "CAST(place AS STRING) AS station",
        "place / 1000 AS latitude",
        "0.5D AS longitude",
    )


def test_joins_split_skewed_key_across_tasks(spark, crowded_stops):
    stations_df = crowded_stops.groupBy("station").count()
    tracts_df = make_df(spark, TRACTS_SCHEMA, [make_tract("1", make_square(0, 0, 1))])
    with settings(spark, LARGE_INPUT_CONFIG):
        assert "skew=true" in final_plan(lookup(crowded_stops, stations_df, "station"))
        assert "skew=true" in final_plan(
            join_stop_coordinates(stations_df, crowded_stops)
        )
        assert "skew=true" in final_plan(locate_tract(crowded_stops, tracts_df))


def test_null_join_keys_do_not_cause_skew_without_aqe(spark):
    df = spark.range(0, 40_000, 1, 40).selectExpr("IF(id % 2 = 0, NULL, id) AS key")
    with settings(spark, LARGE_INPUT_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            df, spark.range(100).selectExpr("id AS key", "id AS value"), "key"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_ranking_multiple_columns_shuffles_wide_rows_at_most_once(spark):
    df = spark.range(1000).selectExpr(
        "'a' AS agency", "nullif(id % 7, 0) AS a", "id / 3 AS b", "-id AS wide"
    )
    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    expected = percentile_rank(df, ["a", "b"]).collect()
    for broadcast_limit, expected_shuffles in [(10_000, 0), (10, 1)]:
        with settings(spark, LARGE_INPUT_CONFIG), mock.patch(
            "railshed.operators.ordering.MAX_BROADCAST_RANKS", broadcast_limit
        ):
            ranked_df = percentile_rank(df, ["a", "b"])
            plan = ranked_df._jdf.queryExecution().explainString(explain_mode)
            assert_rows(ranked_df, expected, tolerance=0)
        assert len(re.findall(r"\) Exchange\nInput.*wide#", plan)) == expected_shuffles


def test_stop_at_pole_is_not_exploded_across_all_longitudes(spark):
    grid = TractGrid.of(
        make_df(spark, TRACTS_SCHEMA, [make_tract("1", make_square(0, 0, 1))])
    )
    with mock.patch.object(TractGrid, "search") as mock_search:
        find_edges_within_radius(
            grid,
            make_df(spark, "x double, y double", [(0.0, 90.0), (0.5, 1.001)]),
            1000,
        )
    assert_rows(mock_search.call_args.args[0].select("y"), [(1.001,)])


def test_large_group_with_narrow_value_range_is_split_into_small_buckets(spark):
    df = spark.range(50_000).selectExpr(
        "'a' AS agency", "1 + id * 1e-14 AS value", "1 AS n"
    )
    bucket_sizes_df = (
        compute_bucketed_counts(df, "agency", "value", "n").groupBy("_bucket").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 50_000 / 30


def test_aggregate_is_broadcast_only_within_row_limit(spark):
    df = spark.range(100)
    with settings(spark, LARGE_INPUT_CONFIG):
        for max_rows, is_broadcast in [(100, True), (99, False)]:
            joined_df = df.join(
                broadcast_if_small(df.groupBy("id").count(), max_rows), "id"
            )
            assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 100


def test_clustering_dense_groups_avoids_all_pairs_comparison(spark):
    # Two diagonal lines of 60,000 stops each, 100.5 m apart: 3.6 billion pairs, none linked.
    stops_df = spark.range(120_000).selectExpr(
        "id AS stop_seq",
        "(id / 3000 + id % 2 * 100.5 / sqrt(2)) / 111195 AS latitude",
        "(id / 3000 - id % 2 * 100.5 / sqrt(2)) / 111195 AS longitude",
    )
    clusters_df = (
        cluster_stops(stops_df).select("cluster_id", "cluster_size").distinct()
    )
    assert_rows(clusters_df, [(0, 60_000), (1, 60_000)])


def test_large_file_records_are_distributed_across_partitions(spark):
    records = "".join(f"stop {n},{n / 7},{n / 13}\n" for n in range(400_000))
    files_df = make_df(
        spark,
        "file_id bigint, body string",
        [(1, "station,stop_lat,stop_lon\n" + records)],
    )
    partition_sizes_df = (
        parse_stop_lists(files_df)
        .rows.groupBy(F.spark_partition_id())
        .agg(F.count("latitude"))
    )
    counts = [count for _, count in partition_sizes_df.collect()]
    assert sum(counts) == 400_000
    assert max(counts) <= 2 * 400_000 / min(8, spark.sparkContext.defaultParallelism)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(ridership.hourly_ridership(spark, small_dir))
    (scan,) = re.findall(r"FileScan.*", plan)
    assert "LessThan(transit_timestamp,2024-10-14)" in scan
    assert "fare_class" not in scan


@pytest.mark.parametrize(
    "job", [features.label_above_median, features.stratified_split]
)
def test_labelling_and_splitting_do_not_shuffle_stations(spark, small_dir, job):
    assert "ShuffleQueryStage" not in final_plan(job(spark, small_dir))


def test_top_stations_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = final_plan(ridership.top_stations_per_agency(spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        ridership.service_day_ridership,
        deliveries.scan_station_csv,
        census.attach_census,
        evaluation.threshold_curve,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InArrow", plan)


def test_json_is_parsed_once_for_valid_and_rejected_rows(spark, small_dir):
    plans = []

    def materialize_spy(df):
        plans.append(final_plan(df))
        return session.materialize(df)

    pages_df, files_df = (
        read_table(spark, small_dir, name) for name in ("feature_pages", "inbox_files")
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        for parse, documents_df in [
            (parse_feature_pages, pages_df),
            (parse_json_records, files_df),
        ]:
            with mock.patch(f"{parse.__module__}.materialize", materialize_spy):
                result_plans = [
                    final_plan(result_df) for result_df in parse(documents_df, ["name"])
                ]
            assert "".join([plans.pop(), *result_plans]).count("from_json(") == 1


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(0, 1000, 1, num_partitions) for num_partitions in (1, num_cores + 1)
    )
    assert (
        session.repartition_small_scan(single_partition_df).rdd.getNumPartitions()
        == num_cores
    )
    assert session.repartition_small_scan(
        single_partition_df, min_task_rows=500
    ).rdd.getNumPartitions() == min(num_cores, 2)
    assert (
        session.repartition_small_scan(single_partition_df, min_task_rows=501)
        is single_partition_df
    )
    assert session.repartition_small_scan(multi_partition_df) is multi_partition_df


def make_stub_session(master, checkpoint_dir=None):
    spark_context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=spark_context, conf={session.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert session.get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session("yarn"))


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert session.resolve_output_dir(spark).startswith(shared_dir)
    assert (
        b"ReliableCheckpointRDD"
        in session.materialize(spark.range(3)).rdd.toDebugString()
    )
