"""Readers for the input directory, which holds one ``<table>.parquet`` file or directory per table.

A table may also be provided as ``<table>.csv``, and a feed as a ``<table>.json`` directory of API
responses saved from the agency's map service or open-data portal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS, require_columns
from railshed.session import repartition_small_scan
from railshed.sources.csv_files import scan_csv
from railshed.sources.deliveries import (
    file_metadata_columns,
    list_files,
    cast_to_schema,
)
from railshed.sources.feature_pages import read_page_files, scan_feature_pages
from railshed.sources.folders import list_names
from railshed.sources.json_records import scan_json_records
from railshed.sources.stored import VersionedTable

# Tables with a high per-row cost: each row is a document, a boundary, or dozens of numeric strings.
_EXPENSIVE_TABLES = ("feature_pages", "inbox_files", "tracts", "acs")

# Skip repartitioning an expensive table if its scan already uses this fraction of the cores.
_MIN_CORE_UTILIZATION = 0.75

# Reader for each feed's saved API responses.
_RESPONSE_READERS = {
    "feed_service_day": partial(scan_feature_pages, latest_only=True),
    "feed_monthly": partial(scan_feature_pages, latest_only=True),
    "feed_hourly": scan_json_records,
    "feed_daily": scan_json_records,
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in the input directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.{file_format}"


def detect_table_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the file format of an input table, or None if the table is missing."""
    response_formats = (
        ["json"] if name == "feature_pages" or name in _RESPONSE_READERS else []
    )
    for file_format in ("parquet", "csv", *response_formats):
        entries = list_names(spark, table_path(data_dir, name, file_format))
        if any(not entry.startswith(("_", ".")) for entry in entries):
            return file_format
    return None


def _read_api_responses(
    spark: SparkSession, path: str, name: str, also_requires: Sequence[str]
) -> DataFrame:
    raw_df = _RESPONSE_READERS[name](spark, path, TABLE_SCHEMAS[name].names).reported(
        f"saved replies in {path}"
    )
    # JSON has no header, so a field counts as missing only if no record contains it.
    present = [
        field
        for field in also_requires
        if raw_df.isEmpty() or not raw_df.dropna(subset=field).isEmpty()
    ]
    require_columns(present, list(also_requires), path)
    return cast_to_schema(
        raw_df.select(TABLE_SCHEMAS[name].names), TABLE_SCHEMAS[name], keep_empty=True
    )


def _has_enough_parallelism(df: DataFrame) -> bool:
    """Return whether a scan has enough files and partitions that a shuffle would cost more than it saves."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        min(len(df.inputFiles()), df.rdd.getNumPartitions())
        >= _MIN_CORE_UTILIZATION * num_cores
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, also_requires: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema; raise if a required or ``also_requires`` column is missing."""
    required_columns = [*REQUIRED_COLUMNS[name], *also_requires]
    file_format = detect_table_format(spark, data_dir, name) or "parquet"
    path = table_path(data_dir, name, file_format)
    if file_format == "csv":
        return scan_csv(spark, path, TABLE_SCHEMAS[name], required_columns)
    if file_format == "json" and name in _RESPONSE_READERS:
        return _read_api_responses(spark, path, name, also_requires)
    if file_format == "json":
        return read_page_files(spark, path)

    require_columns(spark.read.parquet(path).columns, required_columns, path)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return (
        repartition_small_scan(df)
        if name in _EXPENSIVE_TABLES and not _has_enough_parallelism(df)
        else df
    )


def aggregate_by_file(
    df: DataFrame,
    data_dir: str,
    name: str,
    key: Column,
    aggregations: Mapping[str, Column],
    cache_path: str,
) -> DataFrame:
    """Group a ``df`` from :func:`read_table` by ``key`` and return partial aggregates for the caller to combine.

    Parquet input is aggregated per file, and each result is cached until the file's size or modification time
    changes. Files older than the oldest new file are skipped, and no input file is read if none is new.
    """
    spark = df.sparkSession
    agg_exprs = [expr.alias(alias) for alias, expr in aggregations.items()]
    if detect_table_format(spark, data_dir, name) != "parquet":
        return df.groupBy(key).agg(*agg_exprs)

    files = list_files(spark, table_path(data_dir, name))
    cache = VersionedTable(spark, cache_path)

    def compute_partials(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*file_metadata_columns(), key).agg(*agg_exprs)

    cached_df = (
        cache.read().join(files, files.columns, "left_semi")
        if cache.exists()
        else compute_partials(df).limit(0)
    )
    new_files = files.join(cached_df, files.columns, "left_anti")
    (min_mtime,) = new_files.agg(F.min(F.unix_micros("modified"))).first()
    if min_mtime is None:
        return cached_df
    recent_df = df.filter(
        F.col("_metadata.file_modification_time")
        >= F.timestamp_micros(F.lit(min_mtime))
    )
    cache.write(
        cached_df.unionByName(
            compute_partials(recent_df).join(new_files, files.columns, "left_semi")
        )
    )
    return cache.read()
