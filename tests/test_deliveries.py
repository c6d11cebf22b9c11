"""Test file parsers against hand-written cases and Python's csv module.

All file contents in this module, including the malformed ones, are synthetic.
"""

import csv
import io
import json
import random
import re
from collections import Counter

import pytest

from railshed.plans import deliveries, loads, ridership
from railshed.schemas import (
    FEATURE_PAGES,
    FEED_READY,
    STATION_TABLE_SCHEMA,
    TEXT,
    LONG,
    MissingColumnsError,
    build_schema,
)
from railshed.sources import (
    acs_replies,
    csv_files,
    feature_pages,
    json_records,
    text_files,
)
from railshed.sources.stored import VersionedTable
from tests.helpers import assert_rows, make_df, read_table_rows, write_tables


def files(spark, *bodies):
    return make_df(spark, "file_id bigint, body string", list(enumerate(bodies)))


def rejected_ids(scan):
    return sorted(row[0] for row in scan.rejected.collect())


def read_csv(body):
    buffer = io.StringIO((body or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    return header, [dict(zip(header, record)) for record in records]


def parse_value(text, data_type):
    if data_type == TEXT or not text:
        return text or None
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
        return None
    if data_type == LONG:
        return int(float(text)) if float(text).is_integer() else None
    return float(text)


def reference_station_rows(data_dir):
    for file in read_table_rows(data_dir, "inbox_files"):
        records = read_csv(file["body"])[1] if file["kind"] == "station_csv" else []
        for record_no, record in enumerate(records, 1):
            if record.get("station_id") and record.get("agency"):
                values = [
                    parse_value(record.get(f.name), f.dataType)
                    for f in STATION_TABLE_SCHEMA
                ]
                yield file["file_id"], record_no, *values


def test_json_parser_preserves_raw_values(spark):
    body = """[{"a": 12.50, "b": "say \\"1.0\\" \\u00fc", "other": {"a": [1e5]}},
               {"b": -0, "A": 3}, {"a": 1E+2, "b": ""}, {"a": null}]"""
    scan = json_records.parse_json_records(files(spark, body, "[]"), ["a", "b"])
    expected = [("12.50", 'say "1.0" ü'), (None, "-0"), ("1E+2", ""), (None, None)]
    assert_rows(
        scan.rows, [(0, record_no, *row) for record_no, row in enumerate(expected, 1)]
    )
    assert rejected_ids(scan) == []


def test_malformed_json_rejects_entire_file(spark):
    valid = '{"a": "1"}'
    bodies = [
        None,
        "",
        " ",
        valid,
        f"[{valid},",
        f"[{valid}] more",
        f"[{valid}],[{valid}]",
        "null",
    ]
    bodies += [
        f"[{valid}, 5]",
        f"[{valid}, null]",
        f"[[{valid}]]",
        f"[{valid},]",
        "[{'a': '1'}]",
    ]
    bodies += [
        '[{"a": NaN}]',
        '[{"a": 007}]',
        "[{1: 2}]",
        '[{"x": {"y": tru}, "a": "1"}]',
    ]
    scan = json_records.parse_json_records(files(spark, *bodies), ["a"])
    assert scan.rows.count() == 0
    assert rejected_ids(scan) == list(range(len(bodies)))


def test_large_documents_are_not_truncated(spark):
    records = [{"a": 'x"' * 200_000}] + [{"a": str(i)} for i in range(50_000)]
    parsed_df = json_records.parse_json_records(
        files(spark, json.dumps(records)), ["a"]
    ).rows
    assert [row.a for row in parsed_df.orderBy("record_no").collect()] == [
        r["a"] for r in records
    ]

    body = 'a\n"' + 'x"",\n' * 200_000 + '"\nlast'
    parsed_df = csv_files.parse_csv(files(spark, body), build_schema(a=TEXT)).rows
    assert_rows(parsed_df, [(0, 1, 'x",\n' * 200_000), (0, 2, "last")])


def test_malformed_features_are_kept_with_nulls(spark):
    body = """{"features": [
        {"geometry": {"y": 40, "x": -7.5e1}, "attributes": {"a.b": 1.50, "a": {"b": 2}}},
        {"attributes": {"a.b": "two"}, "geometry": {"x": "-75.0", "y": "NaN"}},
        {"attributes": [], "geometry": 7}, {}], "more": true}"""
    pages_df = make_df(spark, FEATURE_PAGES, [(1, 9, 100, 104, body)])
    assert_rows(
        feature_pages.parse_feature_pages(pages_df, ["a.b"]).rows.drop(
            "page_id", "layer_id"
        ),
        [
            (100, "1.50", 40.0, -75.0),
            (101, "two", None, None),
            *[(n, None, None, None) for n in (102, 103)],
        ],
    )


def test_deduplication_keeps_latest_valid_page(spark):
    def make_page(name):
        return json.dumps({"features": [{"attributes": {"name": name}}]})

    bodies = [
        make_page("old"),
        make_page("new"),
        make_page("cut")[:-2],
        '{"error": {}}',
        '{"features": [1]}',
    ]
    bodies += ['{"features": {}}', f"[{make_page('listed')}]", "<html></html>", None]
    pages_df = make_df(
        spark, FEATURE_PAGES, [(i, 1, 0, 1, body) for i, body in enumerate(bodies)]
    )
    scan = feature_pages.parse_feature_pages(pages_df, ["name"], latest_only=True)
    assert_rows(scan.rows.select("page_id", "name"), [(1, "new")])
    assert rejected_ids(scan) == list(range(2, len(bodies)))


def test_acs_response_columns_are_resolved_by_header(spark):
    response = [
        ["tract", "b01003_001E", "County", "STATE"],
        ["000100", " 12 ", "003", "01"],
        ["000100", "5", "003"],
        ["100", "5", "003", "01"],
        ["000200", None, "003", "01"],
        [None, "5", "003", "01"],
    ]
    bodies = [
        json.dumps(response),
        json.dumps(response[:1]),
        '[["state"], [1]]',
        '[["a"], null]',
        "[]",
    ]
    scan = acs_replies.parse_acs_replies(files(spark, *bodies))
    assert_rows(
        scan.rows.select("file_id", "row_no", "geoid", "b01003_001e", "b19013_001e"),
        [(0, 1, "01003000100", " 12 ", None), (0, 4, "01003000200", None, None)],
    )
    expected_rejected = [(0, 2), (0, 3), (0, 5), (2, None), (3, None)]
    assert_rows(scan.rejected.select("file_id", "row_no"), expected_rejected)


def test_csv_parser_matches_stdlib_on_random_files(spark):
    rng = random.Random(1)

    def make_random_csv():
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(rng.choice(["", "\ufeff"]) + line_ending * rng.randrange(2))
        writer.writerow(rng.sample("abcd", rng.randint(1, 4)))
        for _ in range(rng.randrange(6)):
            field_lengths = [rng.randrange(5) for _ in range(rng.randrange(6))]
            writer.writerow(
                ["".join(rng.choices('x ,"\r\n\\é#', k=k)) for k in field_lengths]
            )
        return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))

    bodies = [make_random_csv() for _ in range(500)]
    expected = [
        (file_id, record_no, *[record.get(name) or None for name in "abc"])
        for file_id, body in enumerate(bodies)
        for record_no, record in enumerate(read_csv(body)[1], 1)
    ]
    schema = build_schema(a=TEXT, b=TEXT, c=TEXT)
    assert_rows(csv_files.parse_csv(files(spark, *bodies), schema).rows, expected)


def test_stop_list_missing_required_column_is_rejected_with_reason(spark):
    bodies = [
        "station,stop_lat\nA,1",
        None,
        'stop_lon,station,stop_lat\ntbd,5" Rd,2\n3,"cut off',
    ]
    scan = csv_files.parse_stop_lists(files(spark, *bodies))
    assert_rows(scan.rows, [(2, 1, '5" Rd', 2.0, None), (2, 2, "cut off", None, 3.0)])
    assert_rows(scan.rejected, [(0, "missing column stop_lon"), (1, "empty file")])


def test_lines_split_only_on_lf_crlf_and_cr(spark):
    lines_df = text_files.parse_text_lines(
        files(spark, "a\r\n\r b\x0b\u2028\n", "\n", "", None, "z")
    )
    assert_rows(
        lines_df,
        [(0, 1, "a"), (0, 2, ""), (0, 3, " b\x0b\u2028"), (1, 1, ""), (4, 1, "z")],
    )


def test_all_file_types_can_be_read_from_directory(spark, tmp_path):
    def write_files(dir_name, **contents):
        (tmp_path / dir_name).mkdir()
        for file_name, body in contents.items():
            (tmp_path / dir_name / file_name).write_bytes(body.encode())
        return str(tmp_path / dir_name)

    lines_df = text_files.scan_text_lines(spark, write_files("text", a="x\ry"))
    assert_rows(lines_df.drop("file_id"), [(1, "x"), (2, "y")])

    json_scan = json_records.scan_json_records(
        spark, write_files("json", a='[{"n": 1.0}]', b="["), ["n"]
    )
    assert_rows(json_scan.rows.select("n"), [("1.0",)])
    assert rejected_ids(json_scan)[0].endswith("/json/b")

    response = '[["state", "county", "tract"], ["01", "002", "000003"]]'
    tracts_df = acs_replies.scan_acs_table(spark, write_files("acs", a=response)).rows
    assert_rows(tracts_df.select("geoid"), [("01002000003",)])

    station_scan = csv_files.scan_station_files(
        spark, write_files("csv", a="agency,station_id\nX,1\nX,")
    )
    assert_rows(station_scan.rows.select("station_id", "agency"), [("1", "X")])
    assert_rows(station_scan.rejected.drop("file_id"), [(2, "no station_id")])

    header = "\ufeffstation,stop_lat,stop_lon\n"
    stop_scan = csv_files.scan_stops(
        spark, write_files("stops", b=header + "A,3,3", a=header + "A,,1\nA,2,2")
    )
    assert [row.longitude for row in stop_scan.rows.orderBy("stop_seq").collect()] == [
        1,
        2,
        3,
    ]

    pages = {
        f"rail-20{suffix}.json": json.dumps(
            {"features": [{"attributes": {"n": n}} for n in names]}
        )
        for suffix, names in {"": "ab", "_retry": "cd"}.items()
    }
    page_scan = feature_pages.scan_feature_pages(
        spark, write_files("map", **pages), ["n"], "n != 'c'", True
    )
    assert_rows(page_scan.rows.select("feature_no", "n"), [(21, "d")])


def test_jobs_return_same_rows_for_directory_and_table_inputs(
    spark, small_dir, tmp_path
):
    def write_file(relative_path, body):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes((body or "").encode())

    for file in read_table_rows(small_dir, "inbox_files"):
        write_file("inbox/{kind}/{file_id}".format(**file), file["body"])
    for page in read_table_rows(small_dir, "feature_pages"):
        write_file(
            "feature_pages.json/{layer_id}-{result_offset}_{page_id:06}.json".format(
                **page
            ),
            page["body"],
        )

    for job in (
        deliveries.scan_json_records,
        deliveries.scan_acs_replies,
        deliveries.scan_stops_files,
        deliveries.scan_station_csv,
        deliveries.quarterly_export_lines,
        ridership.wide_month_ridership,
        ridership.hourly_exports_to_ridership,
    ):
        expected = job(spark, small_dir).drop("file_id").collect()
        assert_rows(job(spark, str(tmp_path)).drop("file_id"), expected)
    with pytest.raises(MissingColumnsError, match="total_count"):
        deliveries.download_resume_points(spark, str(tmp_path))


def test_feed_job_reads_json_exports_and_csv_stop_list(spark, tmp_path, caplog):
    records = [
        {"stationname": "A", "date": "2024-03-01T00:00:00.000", "rides": rides}
        for rides in ("4", 8, "n/a")
    ]
    for relative_path, body in {
        "feed_daily.json/whole.json": json.dumps(records),
        "feed_daily.json/cut.json": json.dumps(records)[:-3],
        "stops/daily.csv": "station,stop_lat,stop_lon\nA,,2\nA,3,4\n",
    }.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text(body)
    assert_rows(
        ridership.daily_ridership(spark, str(tmp_path)).drop("agency"),
        [("A", 6.0, 3.0, 2.0)],
    )
    assert "1 saved replies" in caplog.text
    with pytest.raises(MissingColumnsError, match="published_at"):
        loads.upsert_daily_rides(spark, str(tmp_path))

    (tmp_path / "stops/daily.csv").write_text("station,stop_lat\nA,1\n")
    with pytest.raises(MissingColumnsError, match="stop_lon"):
        ridership.daily_ridership(spark, str(tmp_path))


def test_csv_feed_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "longitude,station,latitude,line\n1.5, A ,NaN,Red\n"
    )
    (tmp_path / "b [1].csv").write_bytes(
        '\ufeff"latitude",longitude\r\n\r\n2,3\r\n'.encode()
    )
    (tmp_path / "d.csv").write_text(
        'longitude,station,latitude,line\n,"a ""b"",\n\\"\n'
    )
    feed_df = csv_files.scan_csv(spark, tmp_path, FEED_READY, ["latitude", "longitude"])
    assert feed_df.columns == [*FEED_READY.names, "line"]
    assert_rows(
        feed_df,
        [
            (" A ", None, None, 1.5, "Red"),
            (None, None, 2.0, 3.0, None),
            ('a "b",\n\\', *[None] * 4),
        ],
    )

    (tmp_path / "c.csv").write_text("station,latitude\n")
    with pytest.raises(
        MissingColumnsError, match="c.csv lacks required columns: longitude"
    ):
        csv_files.scan_csv(spark, tmp_path, FEED_READY, ["latitude", "longitude"])


def test_delivered_stop_lists_match_stdlib_csv_reader(spark, data_dir, tmp_path):
    expected, expected_rejected = [], []
    for file in read_table_rows(data_dir, "inbox_files"):
        if file["kind"] != "stops_csv":
            continue
        header, records = read_csv(file["body"])
        if not {"station", "stop_lat", "stop_lon"} <= set(header):
            expected_rejected.append((file["file_id"],))
            continue
        for record_no, record in enumerate(records, 1):
            coordinates = [
                parse_value(record.get(name), float)
                for name in ("stop_lat", "stop_lon")
            ]
            expected.append(
                (
                    file["file_id"],
                    record_no,
                    record.get("station") or None,
                    *coordinates,
                )
            )
    assert_rows(deliveries.scan_stops_files(spark, data_dir, tmp_path), expected)
    assert_rows(
        VersionedTable(spark, tmp_path / "rejected/stops_csv").read().select("file_id"),
        expected_rejected,
    )


def test_delivered_station_files_match_stdlib_csv_reader(spark, data_dir):
    assert_rows(
        deliveries.scan_station_csv(spark, data_dir), reference_station_rows(data_dir)
    )


def test_station_upsert_keeps_latest_delivered_record(spark, data_dir):
    existing = {
        row["station_id"]: [None if v != v else v for v in row.values()]
        + ["kept", None]
        for row in read_table_rows(data_dir, "station_table")
    }
    expected = dict(existing)
    for file_id, _, *values in sorted(
        reference_station_rows(data_dir), key=lambda row: row[:2]
    ):
        expected[values[0]] = [
            *values,
            "updated" if values[0] in existing else "inserted",
            file_id,
        ]
    assert_rows(loads.upsert_station_table(spark, data_dir), expected.values())


def test_rejection_report_reconciles_station_record_counts(spark, medium_dir):
    input_counts = Counter()
    for file in read_table_rows(medium_dir, "inbox_files"):
        if file["kind"] == "station_csv":
            input_counts[file["file_id"]] = len(read_csv(file["body"])[1])
    processed_counts = Counter(
        file_id for file_id, *_ in reference_station_rows(medium_dir)
    )
    report = deliveries.delivery_rejections(spark, medium_dir).collect()
    for row in report:
        if row.kind == "station_csv" and row.reason != "empty file":
            processed_counts[row.file_id] += row.rejections
    assert processed_counts == +input_counts
    assert {row.kind for row in report} == set(deliveries.CHECKED_KINDS)


def test_hourly_exports_are_averaged_over_observed_days(spark, tmp_path):
    def make_export(*entries):
        station = {
            "station_complex_id": "7",
            "station_complex": "Hill",
            "latitude": "40.5",
            "longitude": "-73",
        }
        return json.dumps(
            [
                station | {"transit_timestamp": f"2024-10-{ts}:00:00", "ridership": n}
                for ts, n in entries
            ]
        )

    bodies = [
        make_export(("21T08", "10"), ("21T09", 5)),
        make_export(("23T08", "n/a"), ("99T08", "70")),
        make_export(("22T08", "9")),
    ]
    inbox_rows = [
        (1, "hourly_json", bodies[0]),
        (2, "hourly_json", bodies[1]),
        (3, "hourly_json", bodies[2][:-1]),
    ]
    result_df = ridership.hourly_exports_to_ridership(
        spark, write_tables(tmp_path, inbox_files=inbox_rows)
    )
    assert_rows(
        result_df.select("station", "avg_boardings_per_day", "latitude", "day_count"),
        [("Hill", 7.5, 40.5, 2)],
    )


def test_saved_responses_from_three_agencies_produce_expected_averages(spark, tmp_path):
    def make_page(names, *rows):
        return json.dumps(
            {
                "features": [
                    {"attributes": dict(zip(names.split(), row))} for row in rows
                ]
            }
        )

    season_page = make_page(
        "stop_name day_type_id number_service_days total_ons",
        ["A", "w", 8, 90],
        ["A", "s", 2, 10],
    )
    monthly_rows = [
        ["B", "Streetcar", month, 2024, n]
        for month, n in [("May", 1), ("May", 2), ("June", 5)]
    ]
    daily_lines = [
        json.dumps({"stationname": "C", "date": f"2024-03-0{n}T00:00:00", "rides": n})
        for n in (1, 2)
    ]
    for relative_path, body in {
        "feed_service_day.json/season-0.json": season_page,
        "feed_monthly.json/months-0.json": make_page(
            "stopname mode month_ year_ avgboardings", *monthly_rows
        ),
        "feed_daily.json/days.jsonl": "\n".join(daily_lines),
        "stops/service_day.csv": "station,stop_lat,stop_lon\nA,1,2\nA,9,9",
        "stops/monthly.csv": "station,stop_lat,stop_lon\nB,3,4\nB,5,6",
        "stops/daily.csv": "stop_lon,stop_lat,station\n8,7,C",
    }.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text(body)
    assert_rows(
        ridership.saved_replies_to_ridership(spark, str(tmp_path)).drop(
            "agency", "mode"
        ),
        [
            ("A", 10.0, 1.0, 2.0),
            ("B", 4.0, 3.0, 4.0),
            ("B", 4.0, 5.0, 6.0),
            ("C", 1.5, 7.0, 8.0),
        ],
    )
