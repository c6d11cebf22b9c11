"""Parser for saved Census API responses: a JSON array of string arrays, with the header row first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.functions.documents import JSON_STRING
from railshed.schemas import ACS_VARIABLES, TRACT_CODE_WIDTHS
from railshed.session import materialize
from railshed.sources.deliveries import (
    ParseResult,
    read_whole_files,
    header_positions,
    explode_with_position,
    build_field_exprs,
    parse_error_reason,
)
from railshed.sources.folders import FilePaths


def _json_array_pattern(element_pattern: str) -> str:
    return rf"\s*+\[(?:{element_pattern}(?:,{element_pattern})*+)?+\s*+\]\s*+"


# Validate before parsing, because from_json silently coerces numbers and objects to strings.
_RESPONSE_PATTERN = (
    r"\A"
    + _json_array_pattern(_json_array_pattern(rf"\s*+(?:{JSON_STRING}|null)\s*+"))
    + r"\z"
)


def _parse_response_body() -> Column:
    body = F.col("body")
    return F.when(
        body.rlike(_RESPONSE_PATTERN), F.from_json(body, "array<array<string>>")
    )


def parse_acs_replies(files: DataFrame) -> ParseResult:
    """Parse each response into one row per tract: ``file_id``, ``row_no``, ``geoid`` and the ACS variables.

    Values remain strings. Columns are resolved case-insensitively against each file's header, in any
    order. Unparseable files are rejected with a null ``row_no``. Rows are rejected if their length
    differs from the header's or their state, county or tract code is malformed.
    """
    column_names = [*TRACT_CODE_WIDTHS, *ACS_VARIABLES]
    header = F.transform(F.get("table", 0), lambda name: F.lower(name))
    file_reason = parse_error_reason("a complete JSON array of string arrays").alias(
        "reason"
    )
    parsed = materialize(
        files.select("file_id", _parse_response_body().alias("table"), file_reason)
    )
    tables = (
        parsed.drop("reason")
        .withColumn("header", header)
        .withColumns(
            {
                "positions": header_positions("header", column_names),
                "width": F.size("header"),
            }
        )
    )
    data_rows = F.slice("table", 2, F.array_size("table"))
    has_valid_codes = " AND ".join(
        rf"{code} RLIKE r'\A\d{{{digits}}}\z'"
        for code, digits in TRACT_CODE_WIDTHS.items()
    )
    row_reason = (
        F.when(F.size("item") != F.col("width"), "length differs from the header")
        .when(F.expr(has_valid_codes), None)
        .otherwise("malformed state, county or tract")
    )
    rows = (
        explode_with_position(
            tables, data_rows, "row_no", keep=["file_id", "positions", "width"]
        )
        .selectExpr("*", *build_field_exprs("item", "positions", column_names))
        .withColumn("reason", row_reason)
    )

    valid_rows = rows.filter("reason IS NULL").withColumn(
        "geoid", F.concat(*TRACT_CODE_WIDTHS)
    )
    rejected_rows = rows.filter("reason IS NOT NULL").select(
        "file_id", "row_no", "reason"
    )
    rejected_files = parsed.filter(F.isnull("table")).select("file_id", "reason")
    return ParseResult(
        rows=valid_rows.selectExpr("file_id", "row_no", "geoid", *ACS_VARIABLES),
        rejected=rejected_rows.unionByName(rejected_files, allowMissingColumns=True),
    )


def scan_acs_table(spark: SparkSession, files: FilePaths) -> ParseResult:
    """Read JSON files and parse them with :func:`parse_acs_replies`."""
    return parse_acs_replies(read_whole_files(spark, files))
