"""Parse saved responses from a paginated map service, each a JSON object with a ``features`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from railshed.functions.documents import (
    NUMBER_MARKER,
    parse_marked_number,
    parse_json_strict,
    quote_json_numbers,
    sorted_entries,
    unmarked,
    null_if_any_null,
)
from railshed.operators.columns import add_column_evaluated_once
from railshed.schemas import TEXT, LONG, build_schema
from railshed.session import materialize
from railshed.sources.deliveries import (
    ParseResult,
    read_whole_files,
    explode_with_position,
    parse_error_reason,
)

# Pages are saved as <layer>-<offset>.json, and the response with the layer's feature count as
# <layer>-count.json. Retries of either add a _<anything> suffix before the extension.
_RESPONSE_FILENAME_PATTERN = r"\A(.*)-(\d+|count)(?:_[^/]*)?\.json\z"


def parse_page_features(fields: Sequence[str] | None = ()) -> Column:
    """Parse ``body`` into an array of features with the given attributes (all if None), or null if malformed."""
    feature_schema = build_schema(geometry=build_schema(x=TEXT, y=TEXT))
    if fields is None:
        feature_schema.add("attributes", MapType(TEXT, TEXT))
    elif fields:
        feature_schema.add("attributes", build_schema(**dict.fromkeys(fields, TEXT)))
    page = parse_json_strict(
        quote_json_numbers("body", NUMBER_MARKER),
        build_schema(features=ArrayType(feature_schema)),
    )
    return null_if_any_null(page["features"])


def explode_features(
    pages: DataFrame, fields: Sequence[str] | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``features`` from :func:`parse_page_features` into the rows described in :func:`parse_feature_pages`."""
    keep = ["page_id", "layer_id", *keep]
    exploded_df = explode_with_position(
        pages, F.col("features"), "number", [*keep, "result_offset"]
    )
    attributes_path = "item.attributes"
    if fields is None:
        exploded_df = add_column_evaluated_once(
            exploded_df,
            "entries",
            F.coalesce(sorted_entries(F.col(attributes_path)), F.array()),
        )
        attribute_cols = [
            F.map_from_arrays(
                "entries.key", F.transform("entries.value", unmarked)
            ).alias("attributes")
        ]
    else:
        attribute_cols = [
            unmarked(F.col(attributes_path)[name]).alias(name) for name in fields
        ]
    return exploded_df.select(
        *keep,
        F.expr("result_offset + number - 1 AS feature_no"),
        *attribute_cols,
        parse_marked_number(F.col("item.geometry.y")).alias("latitude"),
        parse_marked_number(F.col("item.geometry.x")).alias("longitude"),
    )


def materialize_parsed_pages(
    pages: DataFrame, fields: Sequence[str] | None
) -> ParseResult:
    """Parse each page once, replacing ``body`` with ``features``. Rejected pages keep their row, with null features."""
    reason = parse_error_reason("a complete JSON object with a features array")
    parsed_df = materialize(
        pages.withColumns(
            {"features": parse_page_features(fields), "reason": reason}
        ).drop("body")
    )
    return ParseResult(
        parsed_df.drop("reason"),
        parsed_df.filter("features IS NULL").select("page_id", "reason"),
    )


def parse_feature_pages(
    pages: DataFrame, fields: Sequence[str] | None = None, latest_only: bool = False
) -> ParseResult:
    """Return one row per feature, with its coordinates and its attributes as strings.

    The columns are ``page_id``, ``layer_id``, ``feature_no`` (position in the layer), either ``fields`` or a map
    of all ``attributes`` in code point order, ``latitude`` and ``longitude``. Numbers keep their original text,
    and nested values become compact JSON. Error responses and truncated pages are rejected in full.
    With ``latest_only``, pages saved more than once are deduplicated to their latest valid copy.
    """
    parsed_df, rejected_df = materialize_parsed_pages(pages, fields)
    if latest_only:
        page_window = Window.partitionBy("layer_id", "result_offset")
        row_number = F.row_number().over(
            page_window.orderBy(F.isnull("features"), F.desc("page_id"))
        )
        parsed_df = parsed_df.withColumn("place", row_number).filter("place = 1")
    return ParseResult(explode_features(parsed_df, fields), rejected_df)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of saved responses as the pages table, using file paths as ids.

    Layer and offset are extracted from file names like ``stations-2000.json``; a file that doesn't match is
    treated as its own layer. The response ``{"count": 2500}`` in ``stations-count.json`` becomes an empty page
    at offset -1, and only that page has a ``total_count``.
    """
    offset_token = F.regexp_extract("file_id", _RESPONSE_FILENAME_PATTERN, 2)
    total_count = F.when(
        offset_token == "count",
        parse_json_strict("body", build_schema(count=LONG))["count"],
    )
    return read_whole_files(spark, folder).select(
        F.col("file_id").alias("page_id"),
        F.regexp_replace("file_id", _RESPONSE_FILENAME_PATTERN, "$1").alias("layer_id"),
        F.when(offset_token == "count", -1)
        .otherwise(F.zeroifnull(offset_token.try_cast("bigint")))
        .alias("result_offset"),
        total_count.alias("total_count"),
        F.when(total_count.isNotNull(), '{"features": []}')
        .otherwise(F.col("body"))
        .alias("body"),
    )


def scan_feature_pages(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] | None = None,
    where: Column | str | None = None,
    latest_only: bool = False,
) -> ParseResult:
    """Apply :func:`parse_feature_pages` to a directory, optionally filtering the features by ``where``."""
    result = parse_feature_pages(read_page_files(spark, folder), fields, latest_only)
    return result if where is None else result._replace(rows=result.rows.filter(where))
