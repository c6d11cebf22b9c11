"""Parallel record boundary detection for CSV files whose quoted fields may contain line breaks.

A task that starts in the middle of a file cannot know whether it is inside quotes. However, each line's quote
state transition depends only on that line, so all splits can be scanned in parallel. If no line that starts
outside quotes ends inside them, every line is a record, and Spark's CSV scan can split the file anywhere.

Otherwise each split is evaluated for both possible start states. The per-split transitions, one row each, are
composed to resolve the actual states, and only the lines of multiline records are then grouped and reassembled.
Fields are always parsed by Spark's built-in CSV parser.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from railshed.operators.joins import broadcast_if_small
from railshed.session import materialize
from railshed.sources.folders import FilePaths, resolve_paths
from railshed.sources.lines import (
    SPLIT_KEYS,
    folder_lines,
    with_file_position,
    with_file_row_number,
)

log = logging.getLogger(__name__)

# Quote state: 0 is outside quotes and 1 is inside. Two-element arrays are indexed by the start state.
_STATES = (0, 1)

# A quote opens a quoted field only at the start of the field; an escaped (doubled) quote does not close it.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_FIELDS = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DIALECT = {"escape": '"'}


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_CLOSED_FIELDS)


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _strip_trailing_cr(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _parse_header(header: Column) -> Column:
    """Parse a header into an array of column names, or null if it is empty.

    Uses a regex because the column count is not known in advance, so no schema can be declared.
    """
    names = F.regexp_extract_all(
        F.concat(F.nullif(header, F.lit("")), F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.transform(
        names,
        lambda name: F.when(
            name.startswith('"'), F.regexp_replace(name, r'\A"|"("?)', "$1")
        ).otherwise(name),
    ).alias("header")


def _positional_schema_ddl(width: int) -> str:
    return ", ".join(f"field_{position} string" for position in range(width))


def _preceding_rows_window(partition: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_start_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the ``ends`` transitions of the preceding rows to add each row's start state as ``starts``.

    A transition preserves the state, toggles it or resets it to a constant. The start state is therefore the
    last reset value, or else the partition's initial state, flipped once for each toggle since then.
    """
    from_outside = F.col("ends")[0]
    from_inside = F.col("ends")[1]
    toggles = F.col("swaps")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + toggles), ignorenulls=True
    ).over(window)
    starts = F.array(
        *[
            ((F.coalesce(last_reset, F.lit(initial)) + toggles) % 2).cast("int")
            for initial in _STATES
        ]
    )
    with_toggles = transitions.withColumn(
        "swaps", F.count_if(from_outside > from_inside).over(window)
    )
    return with_toggles.withColumn("starts", starts).drop("swaps")


def stitch_records(lines: DataFrame) -> DataFrame:
    """Assemble ordered lines into ``file_id``, ``record_no`` and ``record``. Record 0 is always the file's header.

    Empty lines between records are skipped. An unclosed quote consumes the rest of its file.
    """
    line = F.col("line")
    line_window = _preceding_rows_window(SPLIT_KEYS, "place")
    ends = F.array(
        *[
            _has_unclosed_quote(text).cast("int")
            for text in (line, F.concat(F.lit('"'), line))
        ]
    )
    end_states = [F.col("ends")[F.col("starts")[initial]] for initial in _STATES]
    record_counts = [
        F.count_if((state == 0) & ~_is_empty(line)) for state in end_states
    ]
    states_df = _with_start_state(lines.withColumn("ends", ends), line_window)
    states_df = materialize(
        states_df.withColumn(
            "closed", F.array(*[n.over(line_window) for n in record_counts])
        )
    )

    split_transitions = states_df.groupBy(*SPLIT_KEYS).agg(
        F.array(*[F.max_by(state, "place") for state in end_states]).alias("ends"),
        F.array(*record_counts).alias("closes"),
    )
    split_window = _preceding_rows_window(["file_id"], "split")
    entry_state = F.col("entry")
    splits_df = _with_start_state(split_transitions, split_window).withColumn(
        "entry", F.col("starts")[0]
    )
    offset = F.zeroifnull(F.sum(F.col("closes")[entry_state]).over(split_window)).alias(
        "before"
    )
    lines_df = states_df.join(
        broadcast_if_small(splits_df.select(*SPLIT_KEYS, "entry", offset)), SPLIT_KEYS
    ).selectExpr(
        *lines.columns,
        "before + closed[entry] AS record_no",
        "starts[entry] = 0 AND ends[0] = 0 AS is_whole",
    )

    is_complete_row = F.col("is_whole") & (F.col("record_no") > 0)
    complete_df = lines_df.filter(is_complete_row & ~_is_empty(line)).select(
        "file_id", "record_no", line.alias("record")
    )
    fragment = F.when(
        ~(F.col("is_whole") & _is_empty(line)), F.struct("split", "place", "line")
    )
    merged_record = F.array_join(
        F.sort_array(F.collect_list(fragment))["line"], "\n"
    ).alias("record")
    reassembled_df = (
        lines_df.filter(~is_complete_row)
        .groupBy("file_id", "record_no")
        .agg(merged_record)
    )
    return complete_df.unionByName(reassembled_df).withColumn(
        "record", _strip_trailing_cr(F.col("record"))
    )


@dataclass(frozen=True)
class MultilineCsvFiles:
    """CSV files whose records may span lines. ``headers`` holds each ``file_id``'s ``header``, null if empty."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> MultilineCsvFiles:
        """Build headers and records from lines that were split on LF."""
        records = stitch_records(lines)
        headers = records.filter("record_no = 0").select(
            "file_id", _parse_header(F.col("record"))
        )
        return cls(materialize(headers), records.filter("record_no > 0"))

    def fields(self, width: int, numbered: bool) -> DataFrame:
        """Return each record's ``file_id``, ``record_no`` (if ``numbered``) and first ``width`` values as ``fields``."""
        fields = F.from_csv("record", _positional_schema_ddl(width), _DIALECT).alias(
            "fields"
        )
        return self.records.select("file_id", *["record_no"] * numbered, fields)


@dataclass(frozen=True)
class SingleLineCsvFiles:
    """CSV files verified to have one record per line. Used interchangeably with :class:`MultilineCsvFiles`."""

    headers: DataFrame
    files: FilePaths

    def fields(self, width: int, numbered: bool) -> DataFrame:
        """Read the files with Spark's CSV scan, deriving the record order from the same scan."""
        reader = self.headers.sparkSession.read.options(
            header=True, recursiveFileLookup=True, **_DIALECT
        )
        raw_df = reader.csv(resolve_paths(self.files), _positional_schema_ddl(width))
        rows = with_file_position(raw_df).select(
            *SPLIT_KEYS, "place", F.struct(*raw_df.columns).alias("fields")
        )
        return (
            with_file_row_number(materialize(rows), "record_no")
            if numbered
            else rows.select("file_id", "fields")
        )


CsvFiles = SingleLineCsvFiles | MultilineCsvFiles


def open_csv(spark: SparkSession, files: FilePaths) -> CsvFiles:
    """Scan all lines in parallel and return the cheapest reader that parses the files correctly."""
    line = F.col("line")
    lines = folder_lines(spark, files)
    # Conditions under which Spark's CSV scan would break a record in two or skip one when splitting a file.
    fallback_reason = (
        F.when(_has_unclosed_quote(line), "a quoted line break")
        .when(_strip_trailing_cr(line).contains("\r"), "a lone carriage return")
        .when(~line.rlike(r"[^\x00- ]"), "a record of only spaces")
    )
    first_line = F.min(F.struct("split", "place", "line"))
    late_header_reason = F.when(
        first_line["split"] > 0, "a header beyond its first split"
    )
    file_profiles = (
        lines.filter(~_is_empty(line))
        .groupBy("file_id")
        .agg(
            _parse_header(_strip_trailing_cr(first_line["line"])),
            F.concat_ws(
                " and ", F.collect_set(fallback_reason), late_header_reason
            ).alias("obstacles"),
        )
    )
    file_profiles = materialize(file_profiles)
    if unsplittable := file_profiles.filter("obstacles != ''").first():
        log.info(
            "%s has %s, so records are stitched together from lines",
            unsplittable.file_id,
            unsplittable.obstacles,
        )
        return MultilineCsvFiles.of(lines)
    return SingleLineCsvFiles(file_profiles.drop("obstacles"), files)
