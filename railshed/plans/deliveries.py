"""Ingestion jobs for delivered files and saved API responses. Rejections are written to ``<output_dir>/rejected``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.functions.columns import quoted
from railshed.operators.columns import add_source_columns, union_feeds
from railshed.operators.downloads import PaginatedDownloads
from railshed.operators.drift import compute_indicator_drift
from railshed.operators.joins import broadcast_if_small, lookup
from railshed.operators.upserts import prepare_incoming_rows, get_latest_records
from railshed.operators.wide_months import (
    ID_ATTRIBUTE,
    MONTH_ATTRIBUTES,
    NAME_ATTRIBUTE,
)
from railshed.schemas import INDICATORS
from railshed.session import resolve_output_dir
from railshed.sources import json_records
from railshed.sources.feature_pages import (
    explode_features,
    parse_page_features,
    parse_feature_pages,
    materialize_parsed_pages,
)
from railshed.sources.inbox import Inbox
from railshed.sources.stored import VersionedTable
from railshed.sources.tables import read_table

# Source agency and dataset of the quarterly text exports.
QUARTERLY_AGENCY = "Portland TriMet"
QUARTERLY_DATASET = "quarterly_ridership"

# File kinds that are validated on read and can produce rejections.
CHECKED_KINDS = ("hourly_json", "acs_json", "stops_csv", "station_csv")

BULK_EXPORTS = "hourly_exports"
_EXPORT_DATE = rf"\A(?>.*/{BULK_EXPORTS}/).*(\d{{4}}-\d\d-\d\d)"


def _scan(
    spark: SparkSession, data_dir: str, kind: str, output_dir: str | None
) -> DataFrame:
    scan = Inbox(spark, data_dir, kind).read()
    return scan.set_aside(f"{resolve_output_dir(spark, output_dir)}/rejected/{kind}")


def scan_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered hourly exports into one row per record, with six string fields."""
    return _scan(spark, data_dir, "hourly_json", output_dir)


def scan_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bulk hourly JSON Lines exports of any size into numbered records, quarantining corrupt files.

    Files are read from ``hourly_exports``. The export date is parsed from each path, e.g. ``2024-10-07.jsonl``.
    """
    scan = json_records.scan_json_lines(spark, f"{data_dir}/{BULK_EXPORTS}")
    records = scan.set_aside(
        f"{resolve_output_dir(spark, output_dir)}/rejected/{BULK_EXPORTS}"
    )
    export_date = (
        F.regexp_extract("file_id", _EXPORT_DATE, 1)
        .try_cast("date")
        .alias("export_date")
    )
    file_dates = broadcast_if_small(
        records.select("file_id").distinct().select("file_id", export_date)
    )
    return lookup(records, file_dates, "file_id").select(
        "export_date", "record_no", *json_records.HOURLY_FIELDS
    )


def scan_acs_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered Census API responses into one row per tract, with 48 named variables."""
    return _scan(spark, data_dir, "acs_json", output_dir)


def scan_stops_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered stop lists regardless of column layout, preserving each file's row order."""
    return _scan(spark, data_dir, "stops_csv", output_dir)


def scan_station_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered station tables into typed rows, resolving columns by name."""
    return _scan(spark, data_dir, "station_csv", output_dir)


def quarterly_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered quarterly text exports as raw lines, tagged with their source."""
    return add_source_columns(
        Inbox(spark, data_dir, "quarterly_text").read(),
        QUARTERLY_AGENCY,
        QUARTERLY_DATASET,
    )


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by file and reason, so corrected files can be requested from the provider."""
    rejected = union_feeds(
        Inbox(spark, data_dir, kind).read().rejected.withColumn("kind", F.lit(kind))
        for kind in CHECKED_KINDS
    )
    return rejected.groupBy("kind", "file_id", "reason").agg(
        F.count("*").alias("rejections")
    )


def delivered_indicator_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure indicator drift between incoming and stored stations, as a check before merging or scoring."""
    parsed_rows = Inbox(spark, data_dir, "station_csv").read().rows
    incoming = prepare_incoming_rows(
        parsed_rows.select("station_id", "file_id", "record_no", "agency", *INDICATORS)
    )
    baseline = read_table(spark, data_dir, "station_table")
    return compute_indicator_drift(
        baseline, get_latest_records(incoming, "station_id", "record_no")
    )


def scan_feature_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each parseable map layer page into one row per feature, keeping the raw monthly values."""
    fields = [ID_ATTRIBUTE, NAME_ATTRIBUTE, *MONTH_ATTRIBUTES]
    scan = parse_feature_pages(read_table(spark, data_dir, "feature_pages"), fields)
    return scan.set_aside(
        f"{resolve_output_dir(spark, output_dir)}/rejected/feature_pages"
    ).selectExpr(
        "page_id",
        "layer_id",
        "feature_no",
        f"{quoted(ID_ATTRIBUTE)} AS object_id",
        f"{quoted(NAME_ATTRIBUTE)} AS station",
        f"array({', '.join(map(quoted, MONTH_ATTRIBUTES))}) AS month_values",
        "latitude",
        "longitude",
    )


def download_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated download is complete and, if not, the offset to resume from.

    A directory of pages must include each layer's reported feature count, saved as ``<layer>-count.json``.
    """
    pages = read_table(spark, data_dir, "feature_pages")
    return PaginatedDownloads(
        pages.withColumn("feature_count", F.array_size(parse_page_features()))
    ).resume_points()


def assemble_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassemble each downloaded layer from its pages, with all attributes and a completion status.

    Retried pages are deduplicated, and pages after a gap are ignored. Incomplete layers, including those
    with no features, are written to ``<output_dir>/incomplete_layers`` with their resume offsets.
    """
    output_root = resolve_output_dir(spark, output_dir)
    scan = materialize_parsed_pages(
        read_table(spark, data_dir, "feature_pages"), fields=None
    )
    pages = scan.set_aside(f"{output_root}/rejected/feature_pages")
    downloads = PaginatedDownloads(
        pages.withColumn("feature_count", F.array_size("features"))
    )
    layers = broadcast_if_small(downloads.resume_points())
    VersionedTable(spark, f"{output_root}/incomplete_layers").write(
        layers.filter("status != 'complete'")
    )

    used_pages = pages.join(
        broadcast_if_small(downloads.pages_used()), "page_id", "left_semi"
    )
    features = explode_features(
        lookup(used_pages, layers.select("layer_id", "status"), "layer_id"),
        fields=None,
        keep=["status"],
    )
    return features.select(
        "layer_id",
        "feature_no",
        "page_id",
        "status",
        F.map_keys("attributes").alias("attribute_names"),
        F.map_values("attributes").alias("attribute_values"),
        "latitude",
        "longitude",
    )
