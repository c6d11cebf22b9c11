"""Shared helpers for streaming jobs: the file source, the trigger and the result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railshed.schemas import TABLE_SCHEMAS
from railshed.session import STATE_STORE_CONFIG, settings_unless_set
from railshed.sources.stored import VersionedTable


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def open_result_table(
    spark: SparkSession, output_dir: str, partition_by: str | None = None
) -> VersionedTable:
    """Open the table that a streaming job maintains in ``output_dir``."""
    return VersionedTable(spark, f"{output_dir}/table", partition_by)


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "5 minutes"); if unset, process available data and stop.

    Uses the RocksDB state store unless the session configures another provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings_unless_set(spark, STATE_STORE_CONFIG):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/checkpoint"
        )


def start_table_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[VersionedTable, DataFrame, str], None],
    output_dir: str,
    every: str | None,
    output_mode: str = "append",
    partition_by: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``apply_batch`` exactly once, with the result table and a load id.

    Spark replays a batch if the query stops before the batch is committed to the checkpoint. The table
    commits the load id together with the rows, so a replay is detected and leaves the table unchanged.
    """
    table = open_result_table(stream_df.sparkSession, output_dir, partition_by)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch@{batch_id}"
        if load_id in table.applied_loads():
            # A stateful query commits its state only when the batch is consumed, so force evaluation.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(table, batch, load_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        apply_batch_once
    )
    return start(stream_df.sparkSession, writer, output_dir, every)
