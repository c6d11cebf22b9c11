"""Streaming jobs on the hourly feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railshed.functions.aggregates import first_non_null, sum_or_zero
from railshed.operators.columns import add_source_columns
from railshed.operators.hourly import (
    AGENCY,
    COMPLEX_KEY,
    get_accepted_rows,
    add_totals,
    compute_batch_totals,
)
from railshed.operators.stops import COORDINATE_COLUMNS
from railshed.schemas import BOARDINGS_COLUMN
from railshed.sources.folders import exists
from railshed.sources.stored import VersionedTable
from railshed.streaming.repeats import append_new_records
from railshed.streaming.runner import start, start_table_stream


def start_daily_totals(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ridership and row counts per station complex and day.

    Late data can affect any past day, so the totals are kept in the result table rather than in
    streaming state. Each micro-batch rewrites only the date partitions it has rows for.
    """

    def merge_batch(table: VersionedTable, batch: DataFrame, load_id: str) -> None:
        table.merge(compute_batch_totals(batch), add_totals, load_id)

    return start_table_stream(
        feed, merge_batch, output_dir, every, partition_by="service_date"
    )


def start_hourly_ridership(
    feed: DataFrame, output_dir: str, every: str | None = None, agency: str = AGENCY
) -> StreamingQuery:
    """Maintain each station complex's all-time average daily boardings and earliest coordinates.

    The state per complex is a running sum, two coordinates and a set of service dates. Only the
    complexes updated by a micro-batch are emitted and upserted into the result table.
    """
    running_totals = (
        get_accepted_rows(feed)
        .groupBy(*COMPLEX_KEY)
        .agg(
            sum_or_zero("ridership").alias("ridership"),
            *[
                first_non_null(name, "transit_time").alias(name)
                for name in COORDINATE_COLUMNS
            ],
            F.size(F.collect_set("service_date")).cast("bigint").alias("day_count"),
        )
    )
    stations = add_source_columns(running_totals, agency).selectExpr(
        "station_complex_id",
        "station_complex AS station",
        f"ridership / day_count AS {BOARDINGS_COLUMN}",
        *COORDINATE_COLUMNS,
        "agency",
        "day_count",
    )

    def upsert_batch(
        table: VersionedTable, updates_df: DataFrame, load_id: str
    ) -> None:
        table.upsert(updates_df, ["station_complex_id", "station"], load_id)

    return start_table_stream(stations, upsert_batch, output_dir, every, "update")


def start_drop_repeats(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each published version of a record to ``<output_dir>/records`` exactly once, even if late.

    See :mod:`railshed.streaming.repeats` for how records are deduplicated across batches.
    """
    # If a directory has a file sink metadata log, readers see only the files listed in that log.
    if exists(feed.sparkSession, f"{output_dir}/records/_spark_metadata"):
        raise ValueError(
            f"{output_dir}/records was written by Spark's file sink; use a new output folder"
        )
    writer = feed.writeStream.foreachBatch(partial(append_new_records, output_dir))
    return start(feed.sparkSession, writer, output_dir, every)
