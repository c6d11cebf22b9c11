"""Archive web pages as WARC, deduplicating payloads that meet a size threshold."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railshed.llm.dataflow import salted_left_join, store
from railshed.llm.warc import read_warc, write_warc
from railshed.operators.joins import has_at_most_n_rows
from railshed.sources.folders import publish_json
from railshed.sources.publishing import FINISHED, find_published_dir, publish_dir

MAX_BROADCAST_DIGESTS = 200_000

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its original without a join."""
    md5_hex = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Overwrite the archive at ``path`` with one record per row of ``page_id``, ``url`` and ``html``.

    Records are timestamped with ``date``, or the current time by default. Among pages with identical payloads
    of at least ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits of it.
    Null HTML becomes an empty payload, and a null URL or id omits that header. Rows with a null id and
    duplicates of a response row are written as responses. Other columns are ignored, and empty input produces
    an empty archive. Pages are shuffled only if more than ``MAX_BROADCAST_DIGESTS`` payloads have duplicates.
    """
    payloads = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    hashed_pages = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = store(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    if has_at_most_n_rows(originals, MAX_BROADCAST_DIGESTS):
        joined = hashed_pages.join(F.broadcast(originals), "digest", "left")
    else:
        joined = salted_left_join(hashed_pages, originals, "digest", "page_id")
    is_revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    headers = {
        PAGE_FIELD: F.col("page_id").cast("string"),
        ORIGINAL_FIELD: F.when(is_revisit, F.col("original").cast("string")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(
            (date or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        ).alias("date"),
        F.make_valid_utf8("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )

    def write_archive(output_dir: str) -> None:
        write_warc(records, output_dir)
        publish_json(pages.sparkSession, f"{output_dir}/{FINISHED}", {})

    publish_dir(pages.sparkSession, path, write_archive)


def read_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """List an archive's pages: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and SHA-256 are computed from the stored payload for responses, and read from the headers for revisits.
    """
    path = find_published_dir(spark, path) or path

    def read_records(
        record_type: str, content_col: str, size: Column, digest: Column
    ) -> DataFrame:
        columns = ["record_type", "payload_digest", "headers", content_col]
        return read_warc(
            spark, path, F.col("record_type") == record_type, columns
        ).select(
            F.col("headers")[PAGE_FIELD].cast("long").alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("headers")[ORIGINAL_FIELD].cast("long").alias("refers_to"),
        )

    responses = read_records(
        "response", "payload", F.length("payload"), F.sha2("payload", 256)
    )
    declared_size = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1)
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return responses.unionByName(
        read_records("revisit", "http_head", declared_size, declared_digest)
    )
