"""Read files line by line in splits, so a large file is spread across tasks and never held fully in memory.

Three columns preserve file order: ``file_id``, a ``split`` number that increases through the file, and a
``place`` that increments by one within the split. Split boundaries can change between scans, so rows must
be materialized before their positions are used more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators.joins import broadcast_if_small
from railshed.operators.ordering import sum_preceding_rows
from railshed.sources.folders import FilePaths, resolve_paths

SPLIT_KEYS = ["file_id", "split"]
LINES_PER_SPLIT = 2000
DECOMPRESSED_LINES_PER_SPLIT = 20_000


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Prepend ``file_id`` (the path), ``split`` and ``place`` to the columns of a file scan."""
    return scan_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "*",
    )


def folder_lines(
    spark: SparkSession,
    files: FilePaths,
    ending: str | None = "\n",
    skip_blank: bool = False,
    unopened: Sequence[str] = (),
    deal_out: bool = False,
) -> DataFrame:
    """Return one row per ``line`` of ``files``. If ``ending`` is None, LF, CRLF and CR all end a line.

    A byte order mark is dropped. Compressed files are decompressed, but each gzip file is read by a single task.
    Set ``deal_out`` to repartition gzip lines into splits when downstream work costs far more than decompression.
    Files whose ids are in ``unopened`` are excluded from the scan.
    """
    scan_df = spark.read.text(
        resolve_paths(files), lineSep=ending, recursiveFileLookup=True
    )
    if unopened:
        scan_df = scan_df.filter(~F.col("_metadata.file_path").isin(*unopened))
    if skip_blank:
        scan_df = scan_df.filter(F.col("value").rlike(r"[^ \t\r]"))
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    if not deal_out or scan_df.filter(is_gzip).isEmpty():
        return with_file_position(scan_df).withColumnRenamed("value", "line")
    gzip_lines = with_file_position(scan_df.filter(is_gzip)).withColumn(
        "split", F.expr(f"place DIV {DECOMPRESSED_LINES_PER_SPLIT}")
    )
    return (
        with_file_position(scan_df.filter(~is_gzip))
        .union(gzip_lines.repartition(*SPLIT_KEYS))
        .withColumnRenamed("value", "line")
    )


def split_body_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``body`` on LF, as :func:`folder_lines` does. A null or empty body yields one empty line."""
    text = F.regexp_replace(F.coalesce("body", F.lit("")), r"\A\uFEFF", "")
    lines = files.select(
        "file_id", F.posexplode_outer(F.split(text, "\n")).alias("place", "line")
    )
    return lines.selectExpr(
        "file_id", f"place DIV {LINES_PER_SPLIT} AS split", "place", "line"
    )


def with_file_running_sum(
    materialized_df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each file, sorting only within splits."""
    split_totals = materialized_df.groupBy(*SPLIT_KEYS).agg(
        F.sum(value_col).alias("total")
    )
    split_offsets = broadcast_if_small(
        split_totals.select(
            *SPLIT_KEYS,
            sum_preceding_rows("total", ["file_id"], "split").alias(output_col),
        )
    )
    return materialized_df.join(split_offsets, SPLIT_KEYS).withColumn(
        output_col,
        F.col(output_col) + sum_preceding_rows(value_col, SPLIT_KEYS, "place"),
    )


def with_file_row_number(
    materialized_df: DataFrame, output_col: str, skipped_files: DataFrame | None = None
) -> DataFrame:
    """Replace ``split`` and ``place`` with a 1-based row number per file, named ``output_col``.

    Offsets come from a running sum of per-split row counts, so the rows themselves are never sorted.
    Files listed in ``skipped_files`` produce no rows.
    """
    split_stats = materialized_df.groupBy(*SPLIT_KEYS).agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    if skipped_files is not None:
        split_stats = split_stats.join(skipped_files, "file_id", "left_anti")
    offset = sum_preceding_rows("count", ["file_id"], "split") + 1 - F.col("first")
    joined_df = materialized_df.join(
        broadcast_if_small(split_stats.select(*SPLIT_KEYS, offset.alias("shift"))),
        SPLIT_KEYS,
    )
    data_cols = [
        name for name in materialized_df.columns if name not in (*SPLIT_KEYS, "place")
    ]
    return joined_df.select(
        "file_id", (F.col("place") + F.col("shift")).alias(output_col), *data_cols
    )
