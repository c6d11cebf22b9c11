"""Tests for reading JSON arrays split across tasks, using Python's JSON parser as the reference.

All file contents, including the malformed ones, are synthetic.
"""

import gzip
import json
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from railshed.sources import json_arrays, json_records
from railshed.sources.json_records import scan_json_records
from railshed.sources.lines import folder_lines
from tests.helpers import assert_rows
from tests.test_large_files import (
    SPLIT_SIZES,
    with_basename_file_id,
    count_rows_per_partition,
    save,
    splits_of,
)

FIELDS = ["a", "b"]
MALFORMED_BODIES = [
    " \n",
    "[",
    "[{",
    '[{"a": "1"}',
    '[{"a": "1"},',
    '[{"a": "1"},]',
    '[{"a": "1"}]}',
    '\N{BOM}[{"a": "1"}]}',
    '[{"a": "1"}]]',
    '[{"a": "1"}[]',
    '[{"a": "1"}][{"a": "2"}]',
    '[{"a": "1"}[{"a": "2"}]',
    '[{"a": "1"}{"a": "2"}]',
    '[{"a": "1"}, null]',
    '[{"a": "1"}, 5, {"a": "2"}]',
    '[[{"a": "1"}]]',
    '[{"a": "1}, {"a": "2"}]',
    '[{"a": {"b": "1"}, {"a": "2"}]',
    '[{"a": "1"}}, {{"a": "2"}]',
    '[{"a": "\\}"}]',
    '["}"]',
    "[{'a': '1'}]",
    '[{"a": NaN}]',
    "[]}",
]


def random_json_array(rng, num_elements):
    def random_text():
        return "".join(rng.choices('x{}[],:"\\ \né', k=rng.randrange(7)))

    def random_nested(depth):
        return (
            {
                random_text() + "_": [random_nested(depth - 1), random_text()]
                for _ in range(rng.randrange(3))
            }
            if depth
            else 1.5
        )

    objects = [
        {
            "a": random_text(),
            "more": random_nested(2),
            "b": rng.choice([random_text(), None, 12, -0.5]),
        }
        for _ in range(num_elements)
    ]
    objects = [
        dict(rng.sample(list(obj.items()), rng.randint(0, 3))) for obj in objects
    ]
    return json.dumps(
        objects, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def reference_rows(files):
    return [
        (name, record_no, *map(record.get, FIELDS))
        for name, body in files.items()
        for record_no, record in enumerate(
            json.loads(body.encode(), parse_int=str, parse_float=str), 1
        )
    ]


@pytest.mark.parametrize("size", SPLIT_SIZES)
def test_valid_arrays_match_python_parser_and_malformed_arrays_are_rejected(
    spark, tmp_path, size
):
    rng = random.Random(3)
    valid_files = {
        f"whole{n}": random_json_array(rng, 12 if size < 100 else 200) for n in range(4)
    }
    valid_files |= {
        "empty": " [\n] ",
        "flat": '\N{BOM}[{"a": 1e2}\r\n,{}]\n',
        "lookalike": '[{"a": "},{}]"}, {"b": "\\\\"}]',
    }
    malformed_files = {
        f"damaged{n}": body
        for n, body in enumerate([*MALFORMED_BODIES, valid_files["whole0"][:-40]])
    }
    with splits_of(spark, size):
        records_df, rejected_df = scan_json_records(
            spark, save(tmp_path, valid_files | malformed_files), FIELDS
        )
    assert_rows(with_basename_file_id(records_df), reference_rows(valid_files))
    assert_rows(
        with_basename_file_id(rejected_df),
        [(name, "not a complete JSON array of objects") for name in malformed_files],
    )


@pytest.mark.parametrize(
    "more",
    ["x" * 200, {"type": "Point", "note": "}" + "x" * 200}],
    ids=["flat", "nested"],
)
def test_single_line_array_is_read_in_parallel(spark, tmp_path, more):
    save(
        tmp_path,
        {"export.json": json.dumps([{"more": more, "a": n} for n in range(1, 60_001)])},
    )
    records_df = scan_json_records(spark, tmp_path, ["a"]).rows
    counts = count_rows_per_partition(
        records_df, F.when(F.col("a") == F.col("record_no"), 1)
    )
    assert sum(counts) == records_df.count() == 60_000 and max(counts) <= 30_000


def test_flat_and_truncated_arrays_skip_element_reassembly(spark, tmp_path):
    body = '[{"a": "{", "b": [1]}, {"a": 2.50}]'
    save(
        tmp_path,
        {"plain": body, "packed.gz": gzip.compress(body.encode()), "cut": body[:-1]},
    )
    with mock.patch.object(json_arrays, "join_elements", side_effect=AssertionError):
        records_df, rejected_df = scan_json_records(spark, tmp_path, ["a"])
    assert_rows(
        with_basename_file_id(records_df),
        [
            (name, *row)
            for name in ("plain", "packed.gz")
            for row in [(1, "{"), (2, "2.50")]
        ],
    )
    assert_rows(with_basename_file_id(rejected_df).select("file_id"), [("cut",)])


def test_large_array_in_mixed_directory_is_excluded_from_line_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_records, "LONG_LINE_BYTES", 12)
    save(
        tmp_path,
        {
            "large": '[{"a": 1}, {"a": 2}]',
            "small": '[{"a": 3}]',
            "lines": '{"a": 4}\n{"a": 5}',
        },
    )
    with mock.patch.object(
        json_records, "folder_lines", wraps=folder_lines
    ) as folder_lines_spy:
        records_df = scan_json_records(spark, tmp_path, ["a"]).rows
    assert sorted(row.a for row in records_df.collect()) == list("12345")
    assert [
        path.rpartition("/")[2]
        for path in folder_lines_spy.call_args.kwargs["unopened"]
    ] == ["large"]


def test_excluded_file_is_never_read(spark, tmp_path):
    save(tmp_path, {"broken.gz": b"not gzip", "plain": "x"})
    lines_df = folder_lines(spark, tmp_path, unopened=[f"file:{tmp_path}/broken.gz"])
    assert_rows(lines_df.select("line"), [("x",)])
