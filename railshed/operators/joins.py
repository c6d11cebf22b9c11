"""Join strategies for skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import Names, as_name_list, quoted
from railshed.session import materialize

MAX_BROADCAST_ROWS = 50_000
HEAVY_ENTRIES = 5_000
TASK_ROWS = 500_000

Join = Callable[[DataFrame, DataFrame, Names, str], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Names,
    how: str = "left",
    only: Column | bool = True,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``. The join keys must have the same types on both sides.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not true of a table just grouped by the key. Also joining on the key's hash forces that shuffle.
    In a left join, rows that have a null key or fail ``only`` are unmatched and stay distributed across tasks.
    """
    keys = as_name_list(keys)
    key_hash = F.xxhash64(*keys)
    has_keys = F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    left_hash = (
        F.when(has_keys & only, key_hash).otherwise(F.spark_partition_id())
        if how == "left"
        else key_hash
    )
    left = rows.withColumn("_key_hash", left_hash)
    right = table.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Names, value: str, weight: str
) -> DataFrame:
    """Look up ``value`` in a materialized ``table`` whose ``weight`` column is the row count per key.

    The top ``HEAVY_ENTRIES`` entries by weight are broadcast, and their rows stay distributed across tasks.
    Any other key has less than ``1 / HEAVY_ENTRIES`` of the total weight, so it cannot overload a task.
    """
    keys = as_name_list(keys)
    hot_entries = table.orderBy(F.desc(weight), *keys).limit(HEAVY_ENTRIES)
    hot_joined = rows.join(
        F.broadcast(hot_entries.select(*keys, F.struct(value).alias("_heavy"))),
        keys,
        "left",
    )
    joined = lookup(
        hot_joined, table.select(*keys, value), keys, only=F.col("_heavy").isNull()
    )
    return joined.withColumn(value, F.coalesce(F.col("_heavy")[value], value)).drop(
        "_heavy"
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Names, how: str = "left"
) -> DataFrame:
    """Run a "left" or "inner" :func:`lookup`, salting hot keys to handle skew without AQE.

    A key gets one salt per ``TASK_ROWS`` rows, and its entries in ``table`` are replicated for each salt.
    Only the salt counts of the ``HEAVY_ENTRIES`` hottest keys are broadcast; any other key has less than
    ``1 / HEAVY_ENTRIES`` of the rows. Counting keys takes an extra pass over ``rows``, so it should be a
    scan or a materialized table.
    """
    keys = as_name_list(keys)
    counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(
        materialize(
            counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"), *keys)
            .limit(HEAVY_ENTRIES)
        )
    )
    if hot_keys.isEmpty():
        return lookup(rows, table.hint("merge"), keys, how)
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")

    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    # Force a sort-merge join, because Spark estimates the replicated table's size from the original table.
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return lookup(salted_rows, replicated_table, [*keys, "_salt"], how).drop("_salt")


def choose_join_strategy(source: DataFrame) -> Join:
    """Choose a join function for ``source`` and for derived rows with each key at most once per source row.

    A small source needs no salting, as no key can overload a task. Rows derived from a large source are
    materialized so that counting keys in :func:`salted_join` does not recompute them. Both strategies
    return the same result.
    """

    def join_large(
        rows: DataFrame, table: DataFrame, keys: Names, how: str
    ) -> DataFrame:
        return salted_join(
            rows if rows is source else materialize(rows), table, keys, how
        )

    return lookup if has_at_most_n_rows(source, TASK_ROWS) else join_large


def has_at_most_n_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, without running a full count."""
    return df.offset(max_rows).isEmpty()


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a per-group summary and add a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the large side when the summary is joined back. Larger summaries use
    a shuffle join. In both cases the summary is computed once and written to the shared folder.
    """
    materialized = materialize(summary)
    return (
        F.broadcast(materialized)
        if has_at_most_n_rows(materialized, max_rows)
        else materialized
    )
