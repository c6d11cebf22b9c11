"""CSV readers that resolve columns by name against each file's header.

Records are read by position in a single scan, regardless of how many layouts there are, and each file's header
then maps positions to columns. Files may be of any size, and may come from a directory or a DataFrame column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.stops import normalize_stops
from railshed.schemas import (
    DOUBLE,
    STATION_TABLE_SCHEMA,
    TEXT,
    require_columns,
    build_schema,
)
from railshed.session import materialize
from railshed.sources.csv_records import CsvFiles, MultilineCsvFiles, open_csv
from railshed.sources.deliveries import (
    ParseResult,
    header_positions,
    build_field_exprs,
    cast_to_schema,
)
from railshed.sources.folders import FilePaths
from railshed.sources.lines import split_body_lines

_STOP_LIST_SCHEMA = build_schema(station=TEXT, stop_lat=DOUBLE, stop_lon=DOUBLE)


def _with_missing_columns(headers: DataFrame, required: Sequence[str]) -> DataFrame:
    return headers.withColumn(
        "missing", F.array_except(F.lit(list(required)).cast("array<string>"), "header")
    )


def _select_by_header(
    csv: CsvFiles, names: Sequence[str], required: Sequence[str], numbered: bool
) -> ParseResult:
    """Select the named columns as strings, rejecting files that are empty or missing a ``required`` column."""
    reason = F.when(F.isnull("header"), "empty file").when(
        F.size("missing") > 0,
        F.concat(F.lit("missing column "), F.array_join("missing", ", ")),
    )
    validated = _with_missing_columns(csv.headers, required).withColumn(
        "reason", reason
    )
    layouts = validated.select(
        "file_id",
        F.when(F.isnull("reason"), header_positions("header", names)).alias("at"),
    )
    common_layout = F.when(
        F.every(F.isnotnull("at")) & (F.min("at") == F.max("at")), F.min("at")
    )
    positions, max_position = layouts.agg(
        common_layout, F.greatest(F.max(F.array_max("at")), F.lit(0))
    ).first()

    records = csv.fields(max_position + 1, numbered)
    if positions is None:
        with_layout = lookup(
            records, broadcast_if_small(layouts.dropna()), "file_id", "inner"
        )
    else:
        with_layout = records.withColumn("at", F.lit(positions))
    rows = with_layout.withColumn("fields", F.expr("array(fields.*)")).selectExpr(
        *["file_id", "record_no"] * numbered, *build_field_exprs("fields", "at", names)
    )
    return ParseResult(
        rows, validated.dropna(subset="reason").select("file_id", "reason")
    )


def read_records(
    csv: CsvFiles, schema: StructType, required: Sequence[str] = ()
) -> ParseResult:
    """Return one row per record: ``file_id``, a 1-based ``record_no`` in file order, and the ``schema`` columns.

    Missing columns, empty fields and unparseable numbers become null; strings are not trimmed. Files that
    are empty or missing a ``required`` column are rejected, with any missing columns listed in the reason.
    """
    rows, rejected = _select_by_header(csv, schema.names, required, numbered=True)
    return ParseResult(cast_to_schema(rows, schema), rejected)


def _csv_from_bodies(files: DataFrame) -> CsvFiles:
    return MultilineCsvFiles.of(split_body_lines(files))


def parse_csv(
    files: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> ParseResult:
    """Apply :func:`read_records` to a DataFrame of ``file_id`` and ``body``."""
    return read_records(_csv_from_bodies(files), schema, required)


def scan_csv(
    spark: SparkSession,
    files: FilePaths,
    schema: StructType,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with ``schema``, passing extra columns through as strings.

    Raises ``MissingColumnsError``, naming the file, if a ``required`` column is missing. Large files are
    split across tasks, even if they contain multiline fields.
    """
    csv = open_csv(spark, files)
    if (
        invalid := _with_missing_columns(csv.headers, required)
        .filter("size(missing) > 0")
        .orderBy("file_id")
        .first()
    ):
        require_columns(invalid.header, list(required), invalid.file_id)
    header_cols = csv.headers.select(
        "file_id", F.posexplode("header").alias("position", "name")
    ).filter("name != ''")
    cols = sorted(
        header_cols.groupBy("name")
        .agg(F.min(F.struct("file_id", "position")))
        .collect(),
        key=lambda r: r[1],
    )
    names = list(dict.fromkeys([*schema.names, *[row.name for row in cols]]))
    return cast_to_schema(
        _select_by_header(csv, names, required, numbered=False).rows, schema
    )


def _read_stop_lists(csv: CsvFiles) -> ParseResult:
    rows, rejected = read_records(
        csv, _STOP_LIST_SCHEMA, required=_STOP_LIST_SCHEMA.names
    )
    return ParseResult(normalize_stops(rows), rejected)


def parse_stop_lists(files: DataFrame) -> ParseResult:
    """Parse stop lists into ``file_id``, ``record_no``, ``station``, ``latitude`` and ``longitude``."""
    return _read_stop_lists(_csv_from_bodies(files))


def scan_stop_lists(spark: SparkSession, files: FilePaths) -> ParseResult:
    """Read stop lists from CSV files, with the same output as :func:`parse_stop_lists`."""
    return _read_stop_lists(open_csv(spark, files))


def scan_stops(spark: SparkSession, files: FilePaths) -> ParseResult:
    """Read stop lists from CSV files and add the ``stop_seq`` sort key that determines the first stop."""
    rows, rejected = scan_stop_lists(spark, files)
    return ParseResult(
        rows.withColumn("stop_seq", F.struct("file_id", "record_no")), rejected
    )


def _read_station_files(csv: CsvFiles) -> ParseResult:
    parsed, rejected_files = read_records(csv, STATION_TABLE_SCHEMA)
    records = materialize(parsed)
    reason = F.when(F.isnull("station_id"), "no station_id").when(
        F.isnull("agency"), "no agency"
    )
    rejected_records = records.select(
        "file_id", "record_no", reason.alias("reason")
    ).dropna()
    return ParseResult(
        rows=records.filter(reason.isNull()),
        rejected=rejected_records.unionByName(rejected_files, allowMissingColumns=True),
    )


def parse_station_files(files: DataFrame) -> ParseResult:
    """Parse delivered station tables into typed rows, rejecting records with a null ``station_id`` or ``agency``."""
    return _read_station_files(_csv_from_bodies(files))


def scan_station_files(spark: SparkSession, files: FilePaths) -> ParseResult:
    """Read station tables from CSV files, with the same output as :func:`parse_station_files`."""
    return _read_station_files(open_csv(spark, files))
