"""Read open-data exports of flat objects: one JSON array per file, or JSON Lines for exports of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from railshed.functions.documents import (
    parse_json_strict,
    quote_json_numbers,
    null_if_any_null,
)
from railshed.operators.columns import union_feeds, add_column_evaluated_once
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.schemas import TEXT, build_schema
from railshed.session import materialize, materialize_to_parquet
from railshed.sources.deliveries import (
    ParseResult,
    explode_with_position,
    parse_error_reason,
)
from railshed.sources.folders import FilePaths
from railshed.sources.json_arrays import (
    EXPECTED,
    split_on_closing_braces,
    parse_array_fragments,
)
from railshed.sources.lines import folder_lines, with_file_row_number

# Fields of the hourly export required for the ridership metrics.
HOURLY_FIELDS = (
    "station_complex_id",
    "station_complex",
    "latitude",
    "longitude",
    "transit_timestamp",
    "ridership",
)

# Maximum number of characters of a corrupt line to keep for debugging.
SHOWN_CHARACTERS = 1000

# An array file may be a single line. When a directory mixes both formats, the line scan skips the largest array
# files above this size; lines from the remaining array files are read and discarded.
LONG_LINE_BYTES = 16 << 20
MAX_UNOPENED = 10_000

# An object that doesn't match has only string values, so it has no numbers to quote.
_UNQUOTED_VALUE = r'"\s*+:\s*+[^"]'


def _string_schema(fields: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys(fields, TEXT))


def parse_json_records(
    files: DataFrame, fields: Sequence[str] = HOURLY_FIELDS
) -> ParseResult:
    """Return one row per object: ``file_id``, a 1-based ``record_no``, and ``fields`` as strings.

    Values are neither trimmed nor validated, and numbers keep their original text. A file that is not one
    complete array of objects is rejected in full, so a truncated download is never partially loaded.
    """
    records = null_if_any_null(
        parse_json_strict(quote_json_numbers("body"), ArrayType(_string_schema(fields)))
    )
    reason = parse_error_reason(EXPECTED)
    parsed_df = materialize(
        files.select("file_id", records.alias("records"), reason.alias("reason"))
    )
    return ParseResult(
        rows=explode_with_position(parsed_df, parsed_df["records"], "record_no").select(
            "file_id", "record_no", "item.*"
        ),
        rejected=parsed_df.filter("records IS NULL").select("file_id", "reason"),
    )


def _parse_lines(
    lines: DataFrame, fields: Sequence[str], needs_a_field: bool = False
) -> ParseResult:
    json_text = F.when(
        F.col("line").rlike(_UNQUOTED_VALUE), quote_json_numbers("line")
    ).otherwise(F.col("line"))
    record = F.when(
        F.is_valid_utf8("line"), parse_json_strict(json_text, _string_schema(fields))
    )
    corrupt_record = F.when(
        F.isnull("record"), F.make_valid_utf8(F.left("line", F.lit(SHOWN_CHARACTERS)))
    )
    parsed_df = add_column_evaluated_once(lines, "record", record).withColumn(
        "corrupt_record", corrupt_record
    )
    # Write fields under positional names, since Spark refuses to write names that differ only in case.
    positional_record = F.col("record").cast(
        _string_schema([f"field_{i}" for i in range(len(fields))])
    )
    parsed_df = materialize_to_parquet(
        parsed_df.drop("line").withColumn("record", positional_record)
    )
    parsed_df = parsed_df.withColumn(
        "record", F.col("record").cast(_string_schema(fields))
    )

    rejected_df = (
        parsed_df.filter("corrupt_record IS NOT NULL")
        .groupBy("file_id")
        .agg(
            F.lit("a line is not one complete JSON object").alias("reason"),
            F.count("*").alias("damaged_lines"),
            F.min_by("corrupt_record", F.struct("split", "place")).alias(
                "corrupt_record"
            ),
        )
    )
    if needs_a_field:
        all_fields_null = F.expr(
            "every(record IS NOT NULL AND coalesce(record.*) IS NULL) AS foreign"
        )
        files_without_fields = (
            parsed_df.groupBy("file_id").agg(all_fields_null).filter(F.col("foreign"))
        )
        rejected_df = union_feeds(
            [
                rejected_df,
                files_without_fields.selectExpr(
                    "file_id", "'no object has a wanted field' AS reason"
                ),
            ]
        )
    rejected_df = materialize(rejected_df)
    rows = with_file_row_number(
        parsed_df.drop("corrupt_record"), "record_no", skipped_files=rejected_df
    )
    return ParseResult(rows.select("file_id", "record_no", "record.*"), rejected_df)


def scan_json_lines(
    spark: SparkSession, files: FilePaths, fields: Sequence[str] = HOURLY_FIELDS
) -> ParseResult:
    """Read JSON Lines files in splits, returning the same rows as :func:`parse_json_records`.

    Lines end in LF or CRLF, and blank lines are skipped. If any other line is not one complete object,
    the entire file produces no rows, regardless of which task read that line. The file is rejected with
    a count of corrupt lines in ``damaged_lines`` and the first of them in ``corrupt_record``.
    """
    return _parse_lines(
        folder_lines(spark, files, skip_blank=True, deal_out=True), fields
    )


def scan_json_records(
    spark: SparkSession, files: FilePaths, fields: Sequence[str] = HOURLY_FIELDS
) -> ParseResult:
    """Read exports in either format: files starting with ``[`` as JSON arrays, and all others as JSON Lines.

    Both formats are read in splits. Blank files are rejected, as are files in which no object has any of the
    ``fields``, such as the portal's error response.
    """
    fragments = split_on_closing_braces(spark, files)
    starts_with_array = F.min_by(
        F.col("piece").rlike(r"\A[ \t\r\n]*+(\[|\z)"), "place"
    ).alias("is_array")
    file_formats = materialize(
        fragments.filter("split = 0")
        .groupBy("file_id", "file_size")
        .agg(starts_with_array)
    )
    is_array_values = {
        is_array for (is_array,) in file_formats.select("is_array").distinct().collect()
    }
    if False not in is_array_values:
        return parse_array_fragments(fragments, _string_schema(fields))
    if True not in is_array_values:
        return _parse_lines(
            folder_lines(spark, files, skip_blank=True), fields, needs_a_field=True
        )

    array_files = broadcast_if_small(file_formats.filter("is_array").select("file_id"))
    large_array_files = file_formats.filter(
        f"is_array AND file_size > {LONG_LINE_BYTES}"
    ).orderBy(F.desc("file_size"))
    lines = folder_lines(
        spark,
        files,
        skip_blank=True,
        unopened=[row.file_id for row in large_array_files.take(MAX_UNOPENED)],
    )
    results = (
        _parse_lines(
            lookup(lines, array_files, "file_id", "left_anti"),
            fields,
            needs_a_field=True,
        ),
        parse_array_fragments(
            lookup(fragments, array_files, "file_id", "left_semi"),
            _string_schema(fields),
        ),
    )
    return ParseResult(*map(union_feeds, zip(*results)))
