"""Splittable reader for JSON arrays of objects, including single-line files.

Each file is split into *fragments* at every closing brace. The boundaries are valid if the last fragment is the
closing bracket and every other one is a complete object preceded by a comma or the opening bracket. Exports of
flat objects are therefore read in a single pass, without shuffling their text.

A brace can also appear inside a string or close a nested object. For files that fail validation, running sums of
quotes and braces identify the real element boundaries. The fragments between them are merged and validated again.
The objects themselves are always parsed by Spark's built-in JSON parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railshed.functions.documents import parse_json_strict, quote_json_numbers
from railshed.operators.columns import add_column_evaluated_once
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.session import materialize
from railshed.sources.deliveries import ParseResult
from railshed.sources.folders import FilePaths, resolve_paths
from railshed.sources.lines import (
    SPLIT_KEYS,
    with_file_position,
    with_file_row_number,
    with_file_running_sum,
)

EXPECTED = "a complete JSON array of objects"

_ORDER = [*SPLIT_KEYS, "place"]
_ELEMENTS_PER_SPLIT = 500_000
_BYTE_ORDER_MARK_SIZE = 3
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def split_on_closing_braces(spark: SparkSession, files: FilePaths) -> DataFrame:
    """Return one row per fragment (``piece``) between closing braces, with its file position and ``file_size``."""
    raw_df = spark.read.text(
        resolve_paths(files), lineSep="}", recursiveFileLookup=True
    )
    return with_file_position(
        raw_df.selectExpr("value AS piece", "_metadata.file_size")
    )


def _count_occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char)))


def _filter_by_file_ids(rows: DataFrame, files: DataFrame) -> DataFrame:
    return lookup(
        rows, broadcast_if_small(files.select("file_id")), "file_id", "left_semi"
    )


def _parse(fragments: DataFrame, schema: StructType) -> DataFrame:
    """Materialize each fragment's ``record``, byte ``size`` and prefix (``lead``, null if the fragment is invalid)."""
    fragment = F.col("piece")
    prefix = F.translate(F.substring_index(fragment, "{", 1), " \t\r\n", "")
    object_json = F.concat(F.substr(fragment, F.instr(fragment, "{")), F.lit("}"))
    record = F.when(
        fragment.contains("{"),
        parse_json_strict(quote_json_numbers(object_json), schema),
    )
    is_valid = F.when(
        fragment.contains("{"), F.isnotnull("record") & prefix.isin("[", ",")
    ).otherwise(prefix.isin("]", "[]"))
    parsed_df = add_column_evaluated_once(fragments, "record", record)
    return materialize(
        parsed_df.withColumns(
            {"lead": F.when(is_valid, prefix), "size": F.octet_length(fragment)}
        ).drop("piece")
    )


def _validate_files(parsed_df: DataFrame) -> DataFrame:
    """Check whether each file ends with a closing bracket (``is_closed``) and is one valid array (``is_whole``)."""
    prefix = F.col("lead")
    position = F.struct("split", "place")
    # The scan drops a brace at the very end of a file, so detect it from the file size.
    unread_bytes = F.max("file_size") - F.sum(F.col("size") + 1)
    has_trailing_brace = unread_bytes.isin(0, _BYTE_ORDER_MARK_SIZE) & ~F.col(
        "file_id"
    ).rlike(_COMPRESSED)
    is_closed = F.max_by(prefix, position).endswith("]") & ~has_trailing_brace
    has_one_bracket_pair = (F.count_if(prefix.contains("[")) == 1) & (
        F.count_if(prefix.contains("]")) == 1
    )
    is_valid = (
        is_closed
        & F.min_by(prefix, position).startswith("[")
        & has_one_bracket_pair
        & F.every(prefix.isNotNull())
    )
    by_file = parsed_df.groupBy("file_id")
    return materialize(
        by_file.agg(
            is_closed.alias("is_closed"), is_valid.eqNullSafe(True).alias("is_whole")
        )
    )


def join_elements(fragments: DataFrame) -> DataFrame:
    """Merge fragments that belong to the same array element. Files with unbalanced braces produce no rows.

    The running sums are computed over the fragments' quotes and braces only, not their full text.
    """
    fragments = materialize(fragments)
    delimiters = F.col("signs")
    delimiters_df = fragments.select(
        *_ORDER, F.regexp_replace("piece", r'(?s)\\.?|[^"{\\]++', "").alias("signs")
    )
    quote_counts = with_file_running_sum(
        delimiters_df.withColumn("quotes", _count_occurrences(delimiters, '"')),
        "quotes",
        "quotes_before",
    )

    open_quote = F.when(F.col("quotes_before") % 2 == 1, '"').otherwise("")
    braces = F.regexp_replace(
        F.concat(open_quote, delimiters, F.lit("}")), r'"[^"]*+"?', ""
    )
    depth_deltas = materialize(
        quote_counts.select(
            *_ORDER,
            (_count_occurrences(braces, "{") - _count_occurrences(braces, "}")).alias(
                "step"
            ),
        )
    )
    # The last fragment is counted with a closing brace it doesn't have, so a balanced file sums to -1.
    balanced_files = (
        depth_deltas.groupBy("file_id")
        .agg(F.sum("step").alias("depth"))
        .filter("depth = -1")
    )
    depths = with_file_running_sum(
        _filter_by_file_ids(depth_deltas, balanced_files), "step", "depth"
    )
    end_flags = materialize(
        depths.selectExpr(*_ORDER, "INT(depth + step <= 0) AS ends")
    )

    indexed_df = fragments.join(
        with_file_running_sum(end_flags, "ends", "element").hint("merge"), _ORDER
    )
    # Repartition explicitly: Spark would size tasks by compressed shuffle bytes, leaving too few for parsing.
    repartitioned_df = indexed_df.repartition(
        max(fragments.rdd.getNumPartitions(), 1), "file_id", "element"
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "place", "piece")))
    elements = repartitioned_df.groupBy("file_id", "file_size", "element").agg(
        F.array_join(sorted_fragments["piece"], "}").alias("piece")
    )
    return elements.selectExpr(
        "file_id",
        f"element DIV {_ELEMENTS_PER_SPLIT} AS split",
        "element AS place",
        "piece",
        "file_size",
    )


def _records(parsed_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    records_df = parsed_df.filter("record IS NOT NULL").select(*_ORDER, "record")
    numbered_df = with_file_row_number(
        records_df, "record_no", skipped_files=validation_df.filter("NOT is_whole")
    )
    return numbered_df.select("file_id", "record_no", "record.*")


def parse_array_fragments(fragments: DataFrame, schema: StructType) -> ParseResult:
    """Parse :func:`split_on_closing_braces` output into one row per object: ``file_id``, ``record_no`` and its fields.

    ``record_no`` is 1-based, and numbers keep their original text. A file that is not exactly one array of objects
    is rejected and produces no rows, wherever the corruption is. Only one object has to fit in a task's memory.
    """
    parsed_df = _parse(fragments, schema)
    validation_df = _validate_files(parsed_df)
    rows = _records(parsed_df, validation_df)
    invalid_files = validation_df.filter("NOT is_whole")
    if not (files_to_retry := invalid_files.filter("is_closed")).isEmpty():
        parsed_df = _parse(
            join_elements(_filter_by_file_ids(fragments, files_to_retry)), schema
        )
        validation_df = _validate_files(parsed_df)
        rows = rows.unionByName(_records(parsed_df, validation_df))
        invalid_files = invalid_files.join(
            validation_df.filter("is_whole"), "file_id", "left_anti"
        )
    return ParseResult(
        rows, invalid_files.select("file_id", F.lit(f"not {EXPECTED}").alias("reason"))
    )
