"""Readers that load plain-text exports as raw, unparsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railshed.functions.documents import split_lines
from railshed.session import materialize
from railshed.sources.deliveries import explode_with_position
from railshed.sources.folders import FilePaths
from railshed.sources.lines import folder_lines, with_file_row_number


def parse_text_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per line, with ``file_id``, a 1-based ``line_no`` and ``line``."""
    return explode_with_position(
        files, split_lines("body"), "line_no"
    ).withColumnRenamed("item", "line")


def scan_text_lines(spark: SparkSession, files: FilePaths) -> DataFrame:
    """Return the same rows as :func:`parse_text_lines` for files of any size, regardless of input splits."""
    return with_file_row_number(
        materialize(folder_lines(spark, files, ending=None)), "line_no"
    )
