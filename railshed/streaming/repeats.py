"""Deduplicate published records by checking each micro-batch against the keys in the output directory.

Streaming state would cost a lookup and a write per record. Instead, each batch is sorted once, together with the
existing keys it could duplicate. A small index stores each batch's id range per publication day, so files from
non-overlapping batches are skipped. Keys never expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railshed.sources.folders import exists, list_names, publish_json, read_json, rename

KEY = ("record_id", "published_at")

IdRangesByDay = dict[int | None, tuple[int, int]]


def _publication_day() -> Column:
    return F.unix_date(F.col("published_at").cast("date"))


def _collect_id_ranges(batch: DataFrame) -> IdRangesByDay:
    """Collect the minimum and maximum id for each publication day. Null ids are treated as 0."""
    record_id = F.zeroifnull("record_id")
    ranges_df = batch.groupBy(_publication_day()).agg(
        F.min(record_id), F.max(record_id)
    )
    return {day: (min_id, max_id) for day, min_id, max_id in ranges_df.collect()}


def _read_seen_keys(
    output_dir: str, batch: DataFrame, note: str, id_ranges: IdRangesByDay
) -> DataFrame:
    """Read the keys of earlier batches that overlap ``id_ranges``, skipping this batch's manifest, ``note``."""
    spark = batch.sparkSession
    keys_df = batch.select(*KEY)
    overlapping = set()
    for day, (min_id, max_id) in id_ranges.items():
        for name in list_names(spark, f"{output_dir}/days/{day}"):
            if name.endswith(".json") and name != note and name not in overlapping:
                seen_min_id, seen_max_id = read_json(
                    spark, f"{output_dir}/days/{day}/{name}"
                )
                if seen_min_id <= max_id and seen_max_id >= min_id:
                    overlapping.add(name)
    files = [
        file
        for name in sorted(overlapping)
        for file in read_json(spark, f"{output_dir}/batches/{name}")["files"]
    ]
    if not files:
        return keys_df.limit(0)
    seen_df = spark.read.schema(keys_df.schema).parquet(
        *[f"{output_dir}/records/{file}" for file in files]
    )
    min_ids, max_ids = zip(*id_ranges.values())
    seen_df = seen_df.filter(
        F.col("record_id").between(min(min_ids), max(max_ids)) | F.isnull("record_id")
    )
    return seen_df.filter(
        _publication_day().isin(*id_ranges) | F.isnull("published_at")
    )


def _deduplicate_batch(batch: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Keep one row for each key that is not in ``seen_keys``. Key comparison is null-safe."""
    combined_df = batch.withColumn("_arrived", F.lit(True)).unionByName(
        seen_keys, allowMissingColumns=True
    )
    seen_first_window = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("_arrived"))
    flagged_df = combined_df.withColumn(
        "_is_first", F.lag(F.lit(False), default=True).over(seen_first_window)
    )
    return flagged_df.filter("_arrived AND _is_first").drop("_arrived", "_is_first")


def append_new_records(output_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's new records to ``<output_dir>/records``.

    Files are written to a staging directory, committed with a manifest and only then moved into place. If Spark
    replays a batch that already has a manifest, any remaining staged files are moved and nothing is rewritten.
    """
    spark = batch.sparkSession
    batches_dir = f"{output_dir}/batches"
    manifest_name = f"{batch_id:08d}.json"
    if not exists(spark, f"{batches_dir}/{manifest_name}"):
        id_ranges = _collect_id_ranges(batch)
        staging_name = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        _deduplicate_batch(
            batch, _read_seen_keys(output_dir, batch, manifest_name, id_ranges)
        ).write.parquet(f"{batches_dir}/{staging_name}")
        for day, id_range in id_ranges.items():
            if not exists(
                spark, index_path := f"{output_dir}/days/{day}/{manifest_name}"
            ):
                publish_json(spark, index_path, id_range)
        files = [
            name
            for name in list_names(spark, f"{batches_dir}/{staging_name}")
            if name.startswith("part-")
        ]
        publish_json(
            spark,
            f"{batches_dir}/{manifest_name}",
            {"draft": staging_name, "files": files},
        )

    manifest = read_json(spark, f"{batches_dir}/{manifest_name}")
    for file in manifest["files"]:
        if not exists(spark, target_path := f"{output_dir}/records/{file}"):
            rename(spark, f"{batches_dir}/{manifest['draft']}/{file}", target_path)
