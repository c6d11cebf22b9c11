"""DataFrame utilities that keep partitions balanced when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railshed.session import materialize

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_RUNS = 256
_RUN_ROWS = 1_000_000


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries that are created and executed inside the ``with`` block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        # A DataFrame captures the cleanup setting when it is created, so a new projection is needed.
        return materialize(df.select("*"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 2 MB, unless a size is already configured.

    Each batch is copied several times off-heap, and Spark's default is large for full document texts.
    """
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def salted_left_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``left`` to ``right``, salting ``join_key`` with a hash of ``salt_by`` to mitigate skew.

    Each row of ``right`` is replicated only for the salts that occur with its key, so rare keys add no overhead.
    ``left`` is scanned twice.
    """
    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = left.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    )
    salted_right = (
        salted_left.select(join_key, "_salt").distinct().join(right, join_key)
    )
    return salted_left.join(salted_right, [join_key, "_salt"], "left").drop("_salt")


def add_shuffled_row_numbers(
    df: DataFrame, group: str, order_by: Sequence[str], name: str, total_rows: int
) -> DataFrame:
    """Add consecutive zero-based row numbers within each non-null ``group``, in a deterministic pseudorandom order.

    A hash of the ``order_by`` columns splits each group into buckets of at most about a million rows. Each bucket
    is numbered independently and offset by the row count of the preceding buckets. ``df`` is scanned twice.
    """
    num_buckets = max(_MIN_RUNS, total_rows // _RUN_ROWS)
    bucketed = df.withColumn("_run", F.pmod(F.xxhash64(*order_by), F.lit(num_buckets)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(group).orderBy("_run")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(group, "_run")
        .count()
        .select(group, "_run", preceding_count.alias("_shift"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order_by)) - 1
    )
    return (
        bucketed.join(offsets, [group, "_run"])
        .withColumn(name, F.col("_shift") + row_index)
        .drop("_run", "_shift")
    )


def add_sorted_positions(
    df: DataFrame, group: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``position`` within its non-null ``group``, sorted by ``order_by``.

    Rows are range-partitioned evenly, regardless of group sizes and ties. Each partition is numbered
    independently and offset by the group's row count in preceding partitions. Ties are ordered arbitrarily.
    """
    row_id = F.monotonically_increasing_id()
    partitioned = store(df.withColumn("_line", row_id)).repartitionByRange(
        group, *order_by, "_line"
    )
    sorted_df = partitioned.sortWithinPartitions(group, *order_by)
    numbered = store(
        sorted_df.withColumns({"_line": row_id, "_range": F.spark_partition_id()})
    )

    group_window = Window.partitionBy(group)
    preceding_count = F.sum("count").over(group_window.orderBy("_range")) - F.col(
        "count"
    )
    range_stats = numbered.groupBy(group, "_range").agg(
        F.min("_line").alias("first"), F.count("*").alias("count")
    )
    offsets = range_stats.select(
        group,
        "_range",
        (preceding_count - F.col("first")).alias("_shift"),
        F.sum("count").over(group_window).alias("group_size"),
    )
    with_positions = numbered.join(offsets, [group, "_range"]).withColumn(
        "position", F.col("_line") + F.col("_shift")
    )
    return with_positions.drop("_line", "_range", "_shift")


def wrap_row() -> Column:
    """Wrap all input columns in a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the :func:`wrap_row` struct and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )
