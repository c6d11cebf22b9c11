"""Shared helpers for reading delivered files.

``parse_`` functions take a DataFrame of ``file_id`` and ``body``, and ``scan_`` functions read from a directory,
using file paths as ids. Both materialize the parsed data, so that valid and rejected rows come from a single
parse.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railshed.functions.columns import quoted
from railshed.functions.numbers import coerce_numeric, coerce_whole
from railshed.operators.columns import map_columns
from railshed.schemas import DOUBLE, TEXT, LONG
from railshed.sources.folders import FilePaths, resolve_paths
from railshed.sources.stored import VersionedTable

log = logging.getLogger(__name__)


class ParseResult(NamedTuple):
    """A parser's valid rows and its rejected records, with a ``reason`` for each rejection."""

    rows: DataFrame
    rejected: DataFrame

    def set_aside(self, path: str) -> DataFrame:
        """Quarantine the rejected records at ``path`` for review and return the valid rows."""
        VersionedTable(self.rows.sparkSession, path).write(self.rejected)
        return self.rows

    def reported(self, description: str) -> DataFrame:
        """Log a warning with the number of rejected records, if any, and return the valid rows."""
        if rejected_count := self.rejected.count():
            log.warning(
                "%d %s are unreadable and are left out", rejected_count, description
            )
        return self.rows


def cast_to_schema(
    df: DataFrame, schema: StructType, keep_empty: bool = False
) -> DataFrame:
    """Cast string columns to the types in ``schema``.

    Unparseable values become null, as do empty strings unless ``keep_empty`` is set.
    """
    converters = {
        TEXT: lambda col: col if keep_empty else F.nullif(col, F.lit("")),
        DOUBLE: coerce_numeric,
        LONG: coerce_whole,
    }
    for data_type in dict.fromkeys(field.dataType for field in schema):
        names = [field.name for field in schema if field.dataType == data_type]
        df = map_columns(
            df, names, converters.get(data_type, methodcaller("try_cast", data_type))
        )
    return df


def file_metadata_columns() -> list[Column]:
    """Return the ``file_id``, ``file_size`` and ``modified`` columns for a scanned row's source file."""
    aliases = {
        "file_path": "file_id",
        "file_size": "file_size",
        "file_modification_time": "modified",
    }
    return [F.col("_metadata")[field].alias(name) for field, name in aliases.items()]


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the :func:`file_metadata_columns` of every non-empty file under a directory, without opening any."""
    return spark.read.load(
        str(directory), "binaryFile", recursiveFileLookup=True
    ).select(file_metadata_columns())


def read_whole_files(spark: SparkSession, files: FilePaths) -> DataFrame:
    """Read each non-empty file into one ``body``. ``file_id`` is the path, so paths that sort later take precedence."""
    text_df = spark.read.text(
        resolve_paths(files), wholetext=True, recursiveFileLookup=True
    )
    return text_df.selectExpr("_metadata.file_path AS file_id", "value AS body")


def explode_with_position(
    df: DataFrame, items: Column, position_col: str, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode an array into one ``item`` row per element, with its 1-based position in ``position_col``.

    The outer explode is deliberate: for an inner explode, Spark infers an "is not empty" filter that
    parses each document a second time.
    """
    exploded = df.select(*keep, F.posexplode_outer(items).alias(position_col, "item"))
    return exploded.dropna(subset=position_col).withColumn(
        position_col, F.col(position_col).cast("bigint") + 1
    )


def parse_error_reason(expected: str) -> Column:
    """Build the rejection reason for a file whose ``body`` could not be parsed."""
    return F.when(F.length("body") > 0, f"not {expected}").otherwise("empty file")


def header_positions(header_col: str, names: Sequence[str]) -> Column:
    """Return the 0-based index of each name in a file's header array, or -1 if it is missing."""
    return F.transform(
        F.lit(list(names)),
        lambda name: (F.array_position(header_col, name) - 1).cast("int"),
    )


def build_field_exprs(
    fields_col: str, positions_col: str, names: Sequence[str]
) -> list[str]:
    """Build SQL expressions that select the named columns from a record by their :func:`header_positions`."""
    return [
        f"get({fields_col}, {positions_col}[{i}]) AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
