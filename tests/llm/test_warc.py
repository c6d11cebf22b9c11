"""Tests for WARC round trips and filter pushdown. All archives, including the corrupt ones, are synthetic."""

import email
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql import datasource as filters
from pyspark.sql.types import StructType

from railshed.llm import jobs, jobs_sql, warc
from railshed.llm.page_archive import read_archive_index, archive_pages
from railshed.llm.warc import WarcReader, make_splittable, read_warc, write_warc
from railshed.llm.warc_records import WarcError, format_record, read_records
from tests.helpers import assert_rows, make_df, settings, read_table_rows
from tests.llm.corpora import assert_matches_corpus_sql, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(1).randbytes(200_000)
PAYLOADS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    RANDOM_BYTES,
    b"\n" * 3_000_000,
    b"last",
]
RECORDS = [
    {"record_type": f"type{i % 2}", "record_id": str(i), "payload": p}
    for i, p in enumerate(PAYLOADS)
]
UNCOMPRESSED_RECORDS = [format_record(record, compress=False) for record in RECORDS]
ARCHIVES = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "sized members": b"".join(map(format_record, RECORDS)),
    "ordinary members": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
}


def read(archive, predicate=lambda record: True, with_content=True, **byte_range):
    return list(
        read_records(io.BytesIO(archive), predicate, with_content, **byte_range)
    )


def make_reader(path, **options):
    return WarcReader(
        StructType().add("record_id", "string"),
        {"path": f"file:{path}", "pushdown": "true", **options},
    )


def test_compressed_records_are_standard_gzip():
    assert gzip.decompress(ARCHIVES["sized members"]) == ARCHIVES["plain"]


@pytest.mark.parametrize("kind", ARCHIVES)
def test_payloads_round_trip_with_and_without_filtering(kind):
    assert [record["payload"] for record in read(ARCHIVES[kind])] == PAYLOADS
    for parity in (0, 1):
        filtered = read(
            ARCHIVES[kind], lambda record: record["record_type"] == f"type{parity}"
        )
        assert [record["payload"] for record in filtered] == PAYLOADS[parity::2]
    headers = read(ARCHIVES[kind], with_content=False)
    assert [record["content_length"] for record in headers] == [
        len(payload) for payload in PAYLOADS
    ]


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("with_content", [True, False])
def test_truncated_archive_raises(kind, with_content):
    with pytest.raises(WarcError):
        read(ARCHIVES[kind][:100_000], with_content=with_content)


def test_parses_folded_repeated_and_mixed_case_headers():
    header = b"WARC/1.0\nwarc-type:  request\nNote: a\n\tb\nNote: c\n"
    header += b"content-type: application/http\nCONTENT-LENGTH: 12\n\n"
    (record,) = read(header + b"GET /\r\n\r\nabc\n\n")
    assert (record["record_type"], record["headers"]) == ("request", {"Note": "a b, c"})
    assert (record["http_head"], record["payload"], record["date"]) == (
        "GET /",
        b"abc",
        None,
    )


def test_pushdown_follows_sql_semantics_and_returns_unsupported_filters(tmp_path):
    uris = ["http://a.example/", "http://b.example/", None]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(format_record({"record_id": u, "target_uri": u}) for u in uris)
    )
    uri_column = ("target_uri",)
    unsupported_filter = filters.EqualTo(("http_head",), "x")
    for pushed_filter, expected in [
        (filters.Not(filters.StringContains(uri_column, "a.ex")), uris[1:2]),
        (filters.In(uri_column, (uris[0], None)), uris[:1]),
        (filters.Not(filters.In(uri_column, (uris[0], None))), []),
        (filters.GreaterThan(uri_column, uris[0]), uris[1:2]),
        (filters.IsNull(uri_column), [None]),
    ]:
        reader = make_reader(tmp_path)
        assert list(reader.pushFilters([pushed_filter, unsupported_filter])) == [
            unsupported_filter
        ]
        assert [
            uri
            for batch in reader.read(*reader.partitions())
            for uri in batch[0].to_pylist()
        ] == expected


def test_small_files_share_a_partition_and_in_progress_files_are_ignored(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 30,
        "d.warc": 20,
        "e.open": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = make_reader(tmp_path, partition_bytes="100").partitions()
    names = [
        [split.path.rpartition("/")[2][0] for split in partition.stretches]
        for partition in partitions
    ]
    assert names == [["a"], ["b", "c"], ["d"]]


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("with_content", [True, False])
def test_read_can_start_or_end_at_any_record_offset(kind, with_content):
    all_records = read(ARCHIVES[kind], with_content=with_content)
    offsets = [
        record["offset"] for record in all_records if record["offset"] is not None
    ]
    assert len(offsets) == (1 if kind == "one member" else len(RECORDS))
    for index, offset in enumerate(offsets):
        assert (
            read(ARCHIVES[kind], with_content=with_content, end=offset)
            == all_records[:index]
        )
        assert (
            read(ARCHIVES[kind], with_content=with_content, start=offset)
            == all_records[index:]
        )


def read_ids_by_partition(path):
    reader = make_reader(path, partition_bytes="1")
    return sorted(
        [i for batch in reader.read(part) for i in batch[0].to_pylist()]
        for part in reader.partitions()
    )


@pytest.mark.parametrize("kind", ARCHIVES)
def test_external_archive_is_splittable_after_indexing(spark, tmp_path, kind):
    ids = [record["record_id"] for record in RECORDS]
    archive_path = tmp_path / "a.warc"
    archive_path.write_bytes(ARCHIVES[kind])
    assert read_ids_by_partition(tmp_path) == [ids]
    make_splittable(spark, tmp_path, split_bytes=10)
    assert read_ids_by_partition(tmp_path) == (
        [ids] if kind == "one member" else [[i] for i in ids]
    )
    archive_path.write_bytes(ARCHIVES[kind] * 2)
    assert read_ids_by_partition(tmp_path) == [ids * 2]


@pytest.mark.parametrize("compress", [True, False])
def test_written_file_splits_across_partitions_with_nested_warc_payloads(
    spark, tmp_path, compress
):
    rows = [
        (str(i), ARCHIVES["sized members"] + UNCOMPRESSED_RECORDS[1]) for i in range(8)
    ]
    records_df = make_df(spark, "record_id string, payload binary", rows).coalesce(1)
    write_warc(records_df, tmp_path, compress, split_bytes=100_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500000"}):
        result_df = read_warc(spark, tmp_path, columns=records_df.columns)
    assert result_df.rdd.getNumPartitions() == 4
    assert_rows(result_df, rows)


def test_pushdown_skips_decoding_filtered_payloads_and_does_not_leak_between_queries(
    spark, tmp_path
):
    members = [bytearray(format_record(record)) for record in RECORDS]
    members[2][100_000] ^= 1
    with pytest.raises(zlib.error):
        read(b"".join(members))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(spark, tmp_path.as_uri(), "record_type = 'type1'")
    assert_rows(
        records_df.filter("record_id = '1'").select("payload"), [(PAYLOADS[1],)]
    )
    assert_rows(records_df.select("record_id"), [("1",), ("3",)])
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, tmp_path).collect()


def test_output_files_roll_over_and_failed_write_commits_nothing(spark, tmp_path):
    records_df = spark.range(0, 6, 1, 2).selectExpr(
        "STRING(id) AS record_id", "BINARY(repeat('x', 100)) AS payload"
    )
    with pytest.raises(Exception, match="lost"):
        write_warc(
            records_df.filter("IF(record_id = '5', raise_error('lost'), true)"),
            tmp_path,
        )
    write_warc(records_df, tmp_path, compress=False, max_file_bytes=200)
    assert read_warc(spark, tmp_path, columns=["file"]).distinct().count() == 4
    assert_rows(
        read_warc(spark, tmp_path, columns=records_df.columns), records_df.collect()
    )


def test_ignores_files_from_duplicate_task_attempts_and_uncommitted_writes(
    spark, tmp_path
):
    write_warc(make_df(spark, "record_id string", [("1",)]), tmp_path)
    (archive_path,) = tmp_path.rglob("*.warc.gz")
    archive_path.with_name("second-attempt.warc.gz").write_bytes(
        archive_path.read_bytes()
    )
    assert read_warc(spark, tmp_path).count() == 1
    (archive_path.parent / "manifest/_SUCCESS").unlink()
    assert read_warc(spark, tmp_path).count() == 0


def test_unqualified_path_uses_default_file_system_and_rejects_unsupported_scheme(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "qualified", lambda _, path: f"viewfs://cluster{path}")
    with pytest.raises(ValueError, match="not viewfs://cluster"):
        write_warc(make_df(spark, "record_id string", [("1",)]), tmp_path)
    with pytest.raises(ValueError, match="not viewfs://cluster"):
        read_warc(spark, tmp_path)
    assert not list(tmp_path.iterdir())


def test_archive_job_is_idempotent_and_readable_by_independent_parser(
    spark, small_dir, tmp_path
):
    pages = {
        row["page_id"]: row["html"].encode()
        for row in read_table_rows(small_dir, "pages")
    }
    for _ in range(2):
        assert jobs.archived_pages(spark, small_dir, tmp_path).count() == len(pages)
    records = []
    for path in (tmp_path / "pages_warc").rglob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            fields = email.message_from_bytes(header)
            length = int(fields["Content-Length"])
            records.append((fields, remaining[:length].partition(b"\r\n\r\n")[2]))
            remaining = remaining[length:].removeprefix(b"\r\n\r\n")
    payloads = {fields["WARC-Record-ID"]: payload for fields, payload in records}
    actual = [
        (int(fields["Page-ID"]), payloads.get(fields["WARC-Refers-To"], payload))
        for fields, payload in records
    ]
    assert sorted(actual) == sorted(pages.items())


def test_archives_edge_case_pages_and_links_revisits_to_responses(spark, tmp_path):
    large, small = "é" * 50, "x" * 99
    rows = [
        (3, "u\r\nWARC-Type: x", large),
        (2, None, large),
        (2, None, large),
        (None, "u", large),
    ]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", "\r\n\r\n" * 10**6),
    ]
    archive_pages(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)), tmp_path
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    kinds = [("revisit", 2)] + [("response", None)] * (len(rows) - 1)
    expected = [
        (page_id, len(data), hashlib.sha256(data).hexdigest(), *kind)
        for (page_id, data), kind in zip(payloads, kinds)
    ]
    assert_rows(read_archive_index(spark, tmp_path), expected)
    stored = {
        r["headers"].get("Page-ID"): r
        for path in tmp_path.rglob("*.gz")
        for r in read(path.read_bytes())
    }
    assert (stored["3"]["refers_to"], stored["3"]["payload"]) == (
        stored["2"]["record_id"],
        b"",
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, PAGES_SCHEMA, []), tmp_path / "new")
    assert read_archive_index(spark, tmp_path / "new").collect() == []


def test_archive_job_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        jobs.archived_pages(spark, data_dir), data_dir, jobs_sql.ARCHIVED_PAGES
    )
