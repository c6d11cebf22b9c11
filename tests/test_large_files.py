"""Tests for reading files split across tasks. Rows and row numbers must not depend on the split size.

All file contents, including the malformed ones, are synthetic.
"""

import csv
import gzip
import io
import json
import random
import re
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from railshed.plans import deliveries
from railshed.schemas import FEED_READY, TEXT, build_schema
from railshed.session import get_shared_dir
from railshed.sources import csv_records, json_records, text_files
from railshed.sources.csv_files import read_records, scan_csv, scan_stops
from railshed.sources.csv_records import SingleLineCsvFiles, MultilineCsvFiles, open_csv
from railshed.sources.folders import get_dir_size
from railshed.sources.stored import VersionedTable
from tests.helpers import assert_rows, final_plan, settings
from tests.test_deliveries import read_csv

ABC_SCHEMA = build_schema(a=TEXT, b=TEXT, c=TEXT)
SPLIT_SIZES = [7, 300, 1 << 27]


@contextmanager
def splits_of(spark, size):
    """Temporarily use input splits of ``size`` bytes, packed into a few partitions to limit the task count."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(size)}):
        spark.conf.set("spark.sql.files.maxPartitionNum", "8")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionNum")


def save(directory, files):
    for name, body in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return directory


def with_basename_file_id(df):
    return df.withColumn("file_id", F.substring_index("file_id", "/", -1))


def count_rows_per_partition(df, column):
    return [
        count
        for _, count in df.groupBy(F.spark_partition_id())
        .agg(F.count(column))
        .collect()
    ]


def random_csv(rng, alphabet, num_records):
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "\N{BOM}"]))
    writer.writerow(rng.sample(["a", "b", "c", 'd,"e'], rng.randint(2, 4)))
    for _ in range(num_records):
        widths = [rng.randrange(9) for _ in range(rng.choice([0, 2, 3, 4, 5]))]
        writer.writerow(["".join(rng.choices(alphabet, k=width)) for width in widths])
        buffer.write(rng.choice(["", "", "", f'5" Rd,x""y{line_ending}']))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def reference_records(files):
    return [
        (name, record_no, *[record.get(column) or None for column in ABC_SCHEMA.names])
        for name, body in files.items()
        for record_no, record in enumerate(read_csv(body)[1], 1)
    ]


@pytest.mark.parametrize("size", SPLIT_SIZES)
def test_line_numbers_are_consecutive_across_splits(spark, tmp_path, size):
    rng = random.Random(1)
    files = {name: "".join(rng.choices("ab é\v\r\n\n", k=400)) for name in "xy"} | {
        "z": "\n",
        "empty": "",
    }
    expected = [
        (name, line_no, line)
        for name, body in files.items()
        for line_no, line in enumerate(
            re.findall(r"(?!\Z)([^\r\n]*)(?:\r\n?|\n|\Z)", body), 1
        )
    ]
    with splits_of(spark, size):
        lines_df = text_files.scan_text_lines(
            spark, save(tmp_path, files | {"packed.gz": gzip.compress(b"p\nq")})
        )
    assert_rows(
        with_basename_file_id(lines_df),
        [*expected, ("packed.gz", 1, "p"), ("packed.gz", 2, "q")],
    )


@pytest.mark.parametrize("size", SPLIT_SIZES)
@pytest.mark.parametrize(
    ("letters", "kind"),
    [('x ,"\\é#', SingleLineCsvFiles), ('x ,""\r\n\n\\é#', MultilineCsvFiles)],
)
def test_csv_records_match_python_reader(spark, tmp_path, size, letters, kind):
    rng = random.Random(2)
    files = {
        f"{n}.csv": random_csv(rng, letters, 25 if size < 100 else 400)
        for n in range(4)
    }
    with splits_of(spark, size):
        csv_source = open_csv(spark, save(tmp_path, files))
        assert isinstance(csv_source, kind)
        assert_rows(
            with_basename_file_id(read_records(csv_source, ABC_SCHEMA).rows),
            reference_records(files),
        )


@pytest.mark.parametrize(
    "body",
    [
        'a,b\n1,"' + "looks,like\n\n,records\n" * 20 + '"\n2,x',
        "a\n1\n \n2",
        "\n" * 40 + "a\n1",
        '"x\ny",a\n1,2\n3,"cut',
    ],
    ids=[
        "a field over many splits",
        "a record of spaces",
        "a late header",
        "a broken header and a cut-off end",
    ],
)
def test_csv_that_is_unsafe_to_split_is_parsed_correctly(spark, tmp_path, body):
    with splits_of(spark, 16):
        records_df = read_records(
            open_csv(spark, save(tmp_path, {"f": body})), ABC_SCHEMA
        ).rows
        assert_rows(with_basename_file_id(records_df), reference_records({"f": body}))


@pytest.mark.parametrize("separator", [" ", "\n"], ids=["plain", "with line breaks"])
def test_large_csv_feed_is_read_in_parallel(spark, tmp_path, separator):
    records = "".join(
        f'"Stop{separator}{n}",{n / 7},{n / 13},{n}\n' for n in range(400_000)
    )
    save(
        tmp_path,
        {"feed.csv": "station,latitude,longitude,avg_boardings_per_day\n" + records},
    )
    feed_df = scan_csv(spark, tmp_path, FEED_READY)
    is_intact = F.col("station") == F.concat(
        F.lit(f"Stop{separator}"), F.col("avg_boardings_per_day").cast("long")
    )
    counts = count_rows_per_partition(feed_df, F.when(is_intact, 1))
    assert sum(counts) == 400_000 and max(counts) <= 200_000
    assert ("FileScan csv" in final_plan(feed_df.limit(1))) == (separator == " ")


def test_single_line_stop_files_use_native_scan_and_preserve_order(spark, tmp_path):
    stop_files = {
        "a.csv": "stop_lon,station,stop_lat\n"
        + "".join(f'{n},"A, {n}",0\n' for n in range(300)),
        "b.csv": "station,stop_lat,other,stop_lon\r\n"
        + "".join(f"B,0,,{n}\r\n\r\n" for n in range(300, 500)),
        "c.csv": "station,stop_lat\nC,1\n",
    }
    with splits_of(spark, 200), mock.patch.object(
        csv_records, "stitch_records", side_effect=AssertionError
    ):
        stops_df, rejected_df = scan_stops(spark, save(tmp_path, stop_files))
    assert [row.longitude for row in stops_df.orderBy("stop_seq").collect()] == list(
        range(500)
    )
    assert_rows(
        with_basename_file_id(rejected_df), [("c.csv", "missing column stop_lon")]
    )


@pytest.mark.parametrize("size", SPLIT_SIZES)
def test_json_lines_are_numbered_and_malformed_file_is_rejected(spark, tmp_path, size):
    lines = [
        '{"a": 1.50, "b": "x\\n\\"é\N{LINE SEPARATOR}"}',
        "",
        ' {"other": {"a": 1}} ',
        " \t",
    ]
    valid_body = "\r\n".join([*lines, '{"a": "", "b": null}'] * 8)
    files = {
        "whole": "\N{BOM}" + valid_body,
        "cut": f'{valid_body}\n{{"a": "1\n{valid_body}\n{{',
        "blank": "\n\n",
    }
    with splits_of(spark, size):
        records_df, rejected_df = json_records.scan_json_lines(
            spark, save(tmp_path, files), ["a", "b"]
        )
    expected_values = [
        ("1.50", 'x\n"é\N{LINE SEPARATOR}'),
        (None, None),
        ("", None),
    ] * 8
    assert_rows(
        with_basename_file_id(records_df),
        [
            ("whole", record_no, *row)
            for record_no, row in enumerate(expected_values, 1)
        ],
    )
    assert_rows(
        with_basename_file_id(rejected_df).drop("reason"), [("cut", 2, '{"a": "1')]
    )


def test_json_line_must_be_exactly_one_object(spark, tmp_path):
    invalid_lines = [
        b"null",
        b"5",
        b"[]",
        b"[{}]",
        b"{} {}",
        b"{},{}",
        b"{},",
        b"{'a': '1'}",
        b'{"a": NaN}',
        b'{"a": "\xff"}',
    ]
    save(
        tmp_path,
        {str(i): b'{"a": "fine"}\n' + line for i, line in enumerate(invalid_lines)},
    )
    records_df, rejected_df = json_records.scan_json_lines(spark, tmp_path, ["a"])
    assert (records_df.count(), rejected_df.count()) == (0, len(invalid_lines))


def test_json_lines_export_is_read_in_parallel_and_supports_mixed_directories(
    spark, tmp_path
):
    save(
        tmp_path,
        {
            "bulk.json": "".join(
                json.dumps({"a": str(n), "pad": "x" * 200}) + "\n"
                for n in range(1, 60_001)
            )
        },
    )
    records_df = json_records.scan_json_records(spark, tmp_path, ["a"]).rows
    counts = count_rows_per_partition(
        records_df, F.when(F.col("a") == F.col("record_no"), 1)
    )
    assert sum(counts) == 60_000 and max(counts) <= 30_000

    array_body = '\n [\n{"a": 1e2},\n{"a": "2"}\n]'
    save(
        tmp_path,
        {"array.json": array_body, "cut.json": "[{", "error.json": '{"error": true}'},
    )
    records_df, rejected_df = json_records.scan_json_records(spark, tmp_path, ["a"])
    assert records_df.count() == 60_002
    assert_rows(
        with_basename_file_id(records_df).filter("a != STRING(record_no)"),
        [("array.json", 1, "1e2")],
    )
    assert_rows(
        with_basename_file_id(rejected_df).select("file_id"),
        [("cut.json",), ("error.json",)],
    )


def test_bulk_export_job_derives_date_from_path_and_stores_rejections(spark, tmp_path):
    record = '{"ridership": " 3 "}\n'
    exports = {
        "2024-10-07.jsonl": record * 2,
        "day=2024-10-08/part.json": record,
        "undated": record,
    }
    save(
        tmp_path / "2020-01-01" / deliveries.BULK_EXPORTS,
        exports | {"2024-10-09.jsonl": record + "<html>"},
    )
    records_df = deliveries.scan_json_lines(spark, tmp_path / "2020-01-01", tmp_path)
    first_date = date(2024, 10, 7)
    second_date = date(2024, 10, 8)
    assert_rows(
        records_df.select("export_date", "record_no", "ridership"),
        [
            (first_date, 1, " 3 "),
            (first_date, 2, " 3 "),
            (second_date, 1, " 3 "),
            (None, 1, " 3 "),
        ],
    )
    rejected_df = VersionedTable(
        spark, tmp_path / "rejected" / deliveries.BULK_EXPORTS
    ).read()
    assert_rows(
        with_basename_file_id(rejected_df).select("file_id", "corrupt_record"),
        [("2024-10-09.jsonl", "<html>")],
    )


def test_gzip_export_is_parsed_in_parallel_and_stored_compactly(spark, tmp_path):
    def get_stored_bytes():
        return get_dir_size(spark, get_shared_dir(spark))

    text = "".join(
        json.dumps({"a": str(n), "b": "x" * 100}) + "\n" for n in range(1, 60_001)
    )
    files = {
        "bulk.json.gz": gzip.compress(text.encode()),
        "cut.gz": gzip.compress(b"{}\n{"),
        "plain": '{"a": 1}',
    }
    bytes_before = get_stored_bytes()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df, rejected_df = json_records.scan_json_lines(
            spark, save(tmp_path, files), ["a", "b"]
        )
    counts = count_rows_per_partition(
        records_df, F.when(F.col("a") == F.col("record_no"), 1)
    )
    assert sum(counts) == records_df.count() == 60_001 and max(counts) < 60_000
    assert_rows(
        with_basename_file_id(rejected_df).select("file_id", "corrupt_record"),
        [("cut.gz", "{")],
    )
    assert get_stored_bytes() - bytes_before < len(text) / 5


def test_numeric_literals_are_preserved_after_whitespace_and_fields_are_case_sensitive(
    spark, tmp_path
):
    lines = ['{"a":"08:00","A":"x"}', '{"a" \t:\t -1e2}', '{"A":"\\":","a":1.50}']
    records_df = json_records.scan_json_lines(
        spark, save(tmp_path, {"f": "\n".join(lines)}), ["a", "A"]
    ).rows
    assert_rows(
        records_df.drop("file_id"),
        [(1, "08:00", "x"), (2, "-1e2", None), (3, "1.50", '":')],
    )
