"""Tests for joins and row numbering on skewed data, where one hot key holds half of the rows."""

import pyarrow as pa
from pyspark.sql import functions as F

from railshed.llm.dataflow import (
    add_shuffled_row_numbers,
    salted_left_join,
    add_sorted_positions,
    store,
    use_small_batches,
)
from tests.helpers import assert_rows, settings

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    return spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 0, id % 1000) AS key")


def max_partition_rows(df, required_column):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_column))
        .toPandas()
        .iloc[:, 1]
        .max()
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    lookup_df = spark.range(500).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        joined_df = salted_left_join(make_skewed_df(spark), lookup_df, "key", "id")
        assert max_partition_rows(joined_df, "value") < 6000
        assert_rows(
            joined_df, make_skewed_df(spark).join(lookup_df, "key", "left").collect()
        )


def test_row_numbers_are_contiguous_deterministic_and_avoid_skew(spark):
    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        numbered_df = add_shuffled_row_numbers(
            make_skewed_df(spark), "key", ["id"], "number", 20_000
        )
        assert max_partition_rows(numbered_df, "number") < 4000
    for _, row_numbers in numbered_df.toPandas().groupby("key").number:
        assert sorted(row_numbers) == list(range(len(row_numbers)))
    assert_rows(
        add_shuffled_row_numbers(
            make_skewed_df(spark).repartition(5), "key", ["id"], "number", 20_000
        ),
        numbered_df.collect(),
    )


def test_positions_follow_sort_order_and_ties_span_partitions(spark):
    df = make_skewed_df(spark).selectExpr("key", "IF(key = 0, 0, -id) AS value")
    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        positions_df = add_sorted_positions(df, "key", ["value"])
        assert max_partition_rows(positions_df, "position") < 8000
    for _, group in positions_df.toPandas().sort_values("position").groupby("key"):
        assert list(group.position) == list(range(len(group))) and set(
            group.group_size
        ) == {len(group)}
        assert group.value.is_monotonic_increasing


def test_uses_small_arrow_batches_unless_size_is_configured(spark):
    def get_max_batch_rows(session):
        use_small_batches(session)
        texts_df = session.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
        sizes_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n long",
        )
        return sizes_df.agg(F.max("n")).first()[0]

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    assert get_max_batch_rows(configured_session) == 200
    assert get_max_batch_rows(spark.newSession()) < 25


def test_store_uses_reliable_checkpoint_and_preserves_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    checkpointed_df = store(make_skewed_df(spark).groupBy("key").count())
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()
    assert checkpointed_df.count() == 501
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
