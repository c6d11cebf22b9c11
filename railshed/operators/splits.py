"""Reproducible stratified random splits with exact sizes.

Rows are ordered by a seeded hash of their unique key. Only the boundaries between splits are
computed, so the rows themselves are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.functions.columns import quoted
from railshed.operators.joins import broadcast_if_small
from railshed.operators.ordering import choose_bucket_bits, get_values_at_ranks

SEED = 42
SPLITS = ("train", "validation", "test")
SPLIT_FRACTIONS = (0.75, 0.125)

_DUPLICATES_PER_TASK = 1 << 16

SplitAssigner = Callable[[DataFrame], DataFrame]


def _fit_split_assigner(
    rows: DataFrame, key: str, by: str, start_offsets: Sequence[Column], seed: int
) -> SplitAssigner:
    """Return a function that adds ``group_rows`` and ``part``.

    ``part`` is the number of ``start_offsets`` at or before the row's 0-based position in its group.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), key).alias("hash"), F.col(key).alias("key")
    )
    ranks = {f"_start{i}": offset + 1 for i, offset in enumerate(start_offsets)}
    bucket = F.shiftright("_draw.hash", 64 - choose_bucket_bits(rows))
    hashed_keys = rows.select(by, sort_key.alias("_draw"))
    boundaries = broadcast_if_small(
        get_values_at_ranks(hashed_keys, by, "_draw", ranks, bucket)
    )
    part_index = sum(F.when(sort_key >= F.col(name), 1).otherwise(0) for name in ranks)

    def assign_part(df: DataFrame) -> DataFrame:
        return (
            df.join(boundaries, by, "left").withColumn("part", part_index).drop(*ranks)
        )

    return assign_part


def fit_split(
    rows: DataFrame,
    key: str = "station_id",
    by: str = "agency",
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> SplitAssigner:
    """Fit a :func:`stratified_split` and return a function that applies it to any table with the same keys."""
    if min(fractions) < 0 or sum(fractions) >= 1:
        raise ValueError(
            f"Fractions must not be negative and must leave test rows: {fractions}"
        )
    train_size, validation_size = (
        F.expr(f"floor(group_rows * {fraction}BD)") for fraction in fractions
    )
    assign_part = _fit_split_assigner(
        rows, key, by, [train_size, train_size + validation_size], seed
    )

    def assign_split(df: DataFrame) -> DataFrame:
        with_split = assign_part(df).withColumn(
            "split", F.lit(list(SPLITS))[F.col("part")]
        )
        return with_split.drop("part").withColumnRenamed("group_rows", f"{by}_rows")

    return assign_split


def stratified_split(
    rows: DataFrame,
    key: str = "station_id",
    by: str = "agency",
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add the ``split`` label and the group size ``<by>_rows``.

    ``fractions`` sets each group's "train" and "validation" sizes, rounded down; the rest is
    "test". The same seed produces the same split regardless of partitioning or row order.
    """
    return fit_split(rows, key, by, fractions, seed)(rows)


def assign_stratified_folds(
    rows: DataFrame,
    key: str = "station_id",
    by: str = "agency",
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column; fold sizes within a group differ by at most one row."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    start_offsets = [F.expr(f"group_rows * {i} DIV {folds}") for i in range(1, folds)]
    with_part = _fit_split_assigner(rows, key, by, start_offsets, seed)(rows)
    return with_part.withColumn("fold", F.col("part") + 1).drop("part", "group_rows")


def add_station_id(stations: DataFrame) -> DataFrame:
    """Add a unique ``station_id`` derived from each row's contents, independent of row order.

    The id combines the agency, a row hash and a sequence number that distinguishes duplicates.
    Duplicates are counted and then re-expanded in chunks, so no task handles all copies of a
    heavily duplicated row.
    """
    columns = [quoted(name) for name in stations.columns]
    chunks = (
        stations.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_digest", F.md5(F.to_json(F.struct(*columns))))
        .selectExpr(
            "*", f"explode(sequence(1, _copies, {_DUPLICATES_PER_TASK})) AS _first"
        )
        .repartition("_digest", "_first")
    )
    copy_numbers_sql = f"explode(sequence(_first, least(_first + {_DUPLICATES_PER_TASK - 1}, _copies)))"
    return chunks.selectExpr("*", f"{copy_numbers_sql} AS _copy").selectExpr(
        "concat_ws(':', agency, _digest, _copy) AS station_id", *columns
    )
