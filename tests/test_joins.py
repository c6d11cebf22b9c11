"""Tests for lookups and ranking on skewed data, where one value accounts for half of the rows."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from railshed.operators import joins, ordering
from tests.helpers import settings

NO_AQE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_skew_aware_lookup_distributes_hot_key_and_preserves_all_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HEAVY_ENTRIES", 3)
    df = spark.range(0, 8000, 1, 40).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 1000, 7)) AS key"
    )
    lookup_df = spark.range(500).selectExpr(
        "id AS key", "id + 1 AS value", "IF(id = 0, 4000, 8) AS n"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONFIG):
        joined_df = joins.skew_aware_lookup(df, lookup_df, "key", "value", "n")
        actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(8000))
    assert actual.value.equals((actual.key + 1).where(actual.key < 500))
    assert actual.task.value_counts().max() < 2000


@pytest.mark.parametrize("columns", [["rent"], ["rent", "share"]])
def test_percentile_rank_with_ties_matches_pandas_above_broadcast_limit(
    spark, monkeypatch, columns
):
    monkeypatch.setattr(joins, "HEAVY_ENTRIES", 3)
    monkeypatch.setattr(ordering, "MAX_BROADCAST_RANKS", 10)
    df = spark.range(600).selectExpr(
        "id",
        "IF(id % 3 = 0, 'small', 'large') AS agency",
        "IF(id % 2 = 0, 50, nullif(id % 101, 7)) AS rent",
        "id % 37 / 37D AS share",
    )
    actual = (
        ordering.percentile_rank(df, columns).toPandas().set_index("id").sort_index()
    )
    expected = df.toPandas().set_index("id").groupby("agency")[columns].rank(pct=True)
    pd.testing.assert_frame_equal(actual[columns], expected)
