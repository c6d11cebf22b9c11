"""Read incoming files from the ``inbox_files`` table, falling back to the ``inbox/<kind>`` directories."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.operators.joins import broadcast_if_small
from railshed.session import materialize
from railshed.sources.acs_replies import parse_acs_replies, scan_acs_table
from railshed.sources.csv_files import (
    parse_station_files,
    parse_stop_lists,
    scan_station_files,
    scan_stop_lists,
)
from railshed.sources.deliveries import ParseResult, list_files
from railshed.sources.json_records import parse_json_records, scan_json_records
from railshed.sources.stored import VersionedTable
from railshed.sources.tables import read_table, detect_table_format
from railshed.sources.text_files import parse_text_lines, scan_text_lines

# Maps each file kind to its (table parser, directory scanner) pair.
_READERS = {
    "hourly_json": (parse_json_records, scan_json_records),
    "acs_json": (parse_acs_replies, scan_acs_table),
    "stops_csv": (parse_stop_lists, scan_stop_lists),
    "station_csv": (parse_station_files, scan_station_files),
    "quarterly_text": (parse_text_lines, scan_text_lines),
}

PATHS_PER_LOAD = 10_000


class Inbox:
    """Reader for incoming files of one ``kind``."""

    def __init__(self, spark: SparkSession, data_dir: str, kind: str) -> None:
        self._spark = spark
        self._parse, self._scan = _READERS[kind]
        self._folder = f"{data_dir}/inbox/{kind}"
        self._bodies = None
        if detect_table_format(spark, data_dir, "inbox_files") is not None:
            inbox_df = read_table(spark, data_dir, "inbox_files")
            self._bodies = inbox_df.filter(F.col("kind") == kind).select(
                "file_id", "body"
            )

    def read(self) -> ParseResult | DataFrame:
        """Parse all files. Plain text is never rejected, so it is returned as a bare DataFrame."""
        return (
            self._scan(self._spark, self._folder)
            if self._bodies is None
            else self._parse(self._bodies)
        )

    def apply_new(
        self, checkpoint_path: str, process_batch: Callable[[ParseResult], None]
    ) -> None:
        """Parse files not yet in the checkpoint table, pass them to ``process_batch``, then checkpoint them.

        New files are detected without opening them. In a directory, a file whose size or modification time has
        changed counts as new. A run that fails before checkpointing is replayed, so ``process_batch`` must be idempotent.
        """
        checkpoint = VersionedTable(self._spark, checkpoint_path)
        all_files = (
            list_files(self._spark, self._folder)
            if self._bodies is None
            else self._bodies.select("file_id")
        )
        new_files = materialize(
            all_files.join(checkpoint.read(), all_files.columns, "left_anti")
            if checkpoint.exists()
            else all_files
        )
        if not checkpoint.exists():
            process_batch(self.read())
        elif new_files.isEmpty():
            return
        elif self._bodies is None:
            for batch in batched(new_files.toLocalIterator(), PATHS_PER_LOAD):
                process_batch(self._scan(self._spark, [file.file_id for file in batch]))
        else:
            candidate_files = self._bodies.filter(
                F.col("file_id") >= new_files.agg(F.min("file_id")).first()[0]
            )
            process_batch(
                self._parse(
                    candidate_files.join(
                        broadcast_if_small(new_files), "file_id", "left_semi"
                    )
                )
            )
        checkpoint.upsert(new_files, ["file_id"])
