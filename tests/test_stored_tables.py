"""Tests for stored tables and their load jobs: idempotent reruns, late data and crash recovery."""

import csv
import json
import os
import random
import sys
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railshed.plans import loads, stations
from railshed.schemas import FEED_HOURLY, NO_ESTIMATE_SENTINEL
from railshed.sources import inbox, stored
from railshed.sources.csv_files import parse_station_files, scan_station_files
from railshed.sources.station_table import read_station_table, write_station_table
from railshed.sources.stored import VersionedTable
from tests.helpers import (
    NAN,
    make_arrow_table,
    assert_rows,
    make_df,
    stop_before_commit,
    write_tables,
)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def counts(spark, *rows):
    return make_df(spark, "day string, n bigint", rows)


def make_hourly_row(day, riders, published, complex_id="1"):
    timestamp = f"2024-10-{day:02d}T08:00:00"
    return (
        1,
        complex_id,
        "X",
        None,
        None,
        timestamp,
        riders,
        "full",
        datetime(2024, 10, published),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, partition_by="day")
    table.merge(counts(spark, ("01", 1), ("a/b: c", 2)), add_up, "first")
    dirs_before = set(table.current_folders())
    for _ in range(2):
        table = VersionedTable(spark, tmp_path, partition_by="day")
        table.merge(counts(spark, ("a/b: c", 5), ("new", 7)), add_up, "second")
    assert_rows(table.read(), [("01", 1), ("a/b: c", 7), ("new", 7)])
    assert table.applied_loads() == ["first", "second"]
    assert [
        Path(unchanged_dir).name
        for unchanged_dir in dirs_before & set(table.current_folders())
    ] == ["day=01"]


def test_unpartitioned_table_supports_merge_upsert_and_append(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.upsert(counts(spark, ("a", 1), ("b", 2)), ["day"])
    table.merge(counts(spark, ("a", 10)), add_up)
    table.upsert(counts(spark, ("b", 3)), ["day"])
    table.append(counts(spark, ("b", 4)))
    assert_rows(table.read(), [("a", 11), ("b", 3), ("b", 4)])


def test_small_upserts_accumulate_as_deltas_that_are_merged_and_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    expected = {str(n): n for n in range(20_000)}
    VersionedTable(spark, tmp_path).write(counts(spark, *expected.items()))
    (base_dir,) = VersionedTable(spark, tmp_path).current_folders()
    for batch_id in range(4):
        changes = {"7": -batch_id, str(batch_id): -1, f"new {batch_id}": batch_id}
        for _ in range(2):
            VersionedTable(spark, tmp_path).upsert(
                counts(spark, *changes.items()), ["day"], f"batch@{batch_id}"
            )
        expected |= changes
    table = VersionedTable(spark, tmp_path)
    assert table.current_folders()[0] == base_dir and len(table.current_folders()) == 3
    assert_rows(table.read(), expected.items())
    table.compact()
    assert_rows(spark.read.parquet(*table.current_folders()), expected.items())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('disk lost'), id) AS id"
    )
    with pytest.raises(Exception, match="disk lost"):
        table.write(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()

    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk lost"):
        table.write(failing_df)
    assert_rows(VersionedTable(spark, tmp_path).read(), [(0,), (1,)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    second_writer = VersionedTable(spark, tmp_path)
    assert not first_writer.exists() and not second_writer.exists()
    first_writer.write(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.write(spark.range(2))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_merge_resumes_after_crash_without_double_counting(spark, tmp_path):
    rows = [
        make_hourly_row(1, "5", 2),
        make_hourly_row(8, "7", 9),
        make_hourly_row(1, "1", 10),
        make_hourly_row(1, "n/a", 16),
    ]
    input_dir = write_tables(tmp_path / "in", feed_hourly=rows)
    output_dir = tmp_path / "out"
    with stop_before_commit(2), pytest.raises(InterruptedError):
        loads.merge_daily_totals(spark, input_dir, output_dir)
    for _ in range(2):
        totals_df = loads.merge_daily_totals(spark, input_dir, output_dir)
        assert_rows(
            totals_df.select(totals_df.columns[2:]),
            [
                (date(2024, 10, 1), 6.0, 3, datetime(2024, 10, 16)),
                (date(2024, 10, 8), 7.0, 1, datetime(2024, 10, 9)),
            ],
        )


def test_midweek_run_does_not_lose_later_rows_of_that_week(spark, tmp_path):
    rows = [
        make_hourly_row(1, "5", 2),
        make_hourly_row(1, "7", 8),
        make_hourly_row(1, "100", 10),
    ]
    for num_published, expected in [(0, []), (2, [(12.0,)]), (3, [(112.0,)])]:
        input_dir = write_tables(
            tmp_path / str(num_published), feed_hourly=rows[:num_published]
        )
        assert_rows(
            loads.merge_daily_totals(spark, input_dir, tmp_path).select("ridership"),
            expected,
        )


def test_rows_with_same_publication_time_are_counted_across_runs(spark, tmp_path):
    rows = [
        make_hourly_row(1, "5", 2),
        make_hourly_row(1, "100", 9),
        make_hourly_row(8, "1", 9),
        make_hourly_row(1, "7", 2),
        make_hourly_row(1, "1000", 16),
    ]
    for num_rows, expected in [(3, [(105.0,), (1.0,)]), (5, [(1112.0,), (1.0,)])]:
        input_dir = write_tables(tmp_path / str(num_rows), feed_hourly=rows[:num_rows])
        assert_rows(
            loads.merge_daily_totals(spark, input_dir, tmp_path).select("ridership"),
            expected,
        )
    assert len(list(tmp_path.glob("daily_totals/*/service_date=2024-10-08"))) == 1


def test_incremental_run_reads_only_new_feed_files(spark, tmp_path):
    feed_dir = tmp_path / "feed_hourly.parquet"
    feed_dir.mkdir()
    for file_name, rows in {
        "old": [make_hourly_row(1, "5", 2)],
        "new": [make_hourly_row(1, "7", 9)],
    }.items():
        pq.write_table(make_arrow_table(FEED_HOURLY, rows), feed_dir / file_name)
        if file_name == "old":
            os.utime(feed_dir / file_name, (1e9, 1e9))
        totals_df = loads.merge_daily_totals(spark, tmp_path, tmp_path)
        # Modify the file but keep its size and mtime; re-reading it would change its load's checksum.
        pq.write_table(
            make_arrow_table(FEED_HOURLY, [make_hourly_row(1, "6", 2)]),
            feed_dir / "old",
        )
        os.utime(feed_dir / "old", (1e9, 1e9))
    assert_rows(totals_df.select("ridership"), [(12.0,)])


@pytest.mark.parametrize(
    "job",
    [
        loads.merge_daily_totals,
        loads.upsert_daily_rides,
        loads.upsert_acs_estimates,
        loads.upsert_station_table,
        loads.refresh_station_census,
    ],
)
def test_rerun_without_new_rows_writes_nothing(spark, small_dir, tmp_path, job):
    job(spark, small_dir, tmp_path)
    files_before = set(tmp_path.rglob("*"))
    job(spark, small_dir, tmp_path)
    assert set(tmp_path.rglob("*")) == files_before


def test_backfilling_one_week_preserves_other_weeks(spark, tmp_path):
    def backfill(rows, week):
        input_dir = write_tables(tmp_path / str(week), feed_hourly=rows)
        weekly_df = loads.weekly_ridership_backfill(
            spark, input_dir, tmp_path / "out", week
        )
        return sorted(row.avg_boardings_per_day for row in weekly_df.collect())

    assert backfill(
        [
            make_hourly_row(1, "1", 20),
            make_hourly_row(8, "2", 20),
            make_hourly_row(15, "3", 20),
        ],
        None,
    ) == [1, 2, 3]
    revised_rows = [make_hourly_row(1, "10", 20), make_hourly_row(8, "20", 20)]
    assert backfill(revised_rows, date(2024, 10, 9)) == [1, 3, 20]
    assert backfill(revised_rows, date(2024, 10, 14)) == [1, 20]


def test_landing_is_idempotent_and_quarantines_invalid_rows_unchanged(spark, tmp_path):
    invalid_rows = [
        make_hourly_row(32, " 2 ", 9),
        make_hourly_row(8, "x", 9, complex_id=None),
    ]
    input_dir = write_tables(
        tmp_path / "in", feed_hourly=[make_hourly_row(8, "1e1", 9)] * 2 + invalid_rows
    )
    for _ in range(2):
        summary_df = loads.land_hourly_feed(spark, input_dir, tmp_path)
    service_date = date(2024, 10, 8)
    expected = [
        ("accepted", service_date, 2, 0, 20.0),
        ("bad_time", None, 1, 0, 2.0),
        ("no_station", service_date, 1, 1, 0.0),
    ]
    assert_rows(summary_df, expected)
    quarantine_df = VersionedTable(spark, tmp_path / "rejected/feed_hourly").read()
    assert_rows(
        quarantine_df,
        [(*invalid_rows[0], "bad_time"), (*invalid_rows[1], "no_station")],
    )


def test_late_arriving_stale_record_does_not_overwrite_newer_one(spark, tmp_path):
    day = datetime(2023, 5, 1)
    published_early = datetime(2023, 5, 2)
    published_late = datetime(2024, 1, 1)
    null_station_row = (None, day, 1, published_early)
    newer_rows = [
        ("A", day, None, published_late),
        ("B", day, None, published_late),
        ("B", day, 3, published_late),
    ]
    older_rows = [
        ("A", day, 9, published_early),
        ("B", day, 2, published_late),
        null_station_row,
    ]
    for name, rows in {"newer": newer_rows, "older": older_rows}.items():
        rides_df = loads.upsert_daily_rides(
            spark, write_tables(tmp_path / name, feed_daily=rows), tmp_path
        )
    assert_rows(
        rides_df,
        [("A", day.date(), None, published_late), ("B", day.date(), 3, published_late)],
    )
    assert_rows(
        VersionedTable(spark, tmp_path / "rejected/feed_daily").read(),
        [null_station_row],
    )


def test_station_upsert_is_idempotent(spark, tmp_path):
    header = "station_id,agency,population\n"
    input_dir = write_tables(
        tmp_path / "in",
        station_table=[
            {"station_id": key, "agency": "X", "population": 1} for key in "ab"
        ],
        inbox_files=[
            (2, "station_csv", header + "b,X,\nc,X,4\nc,X,5"),
            (1, "station_csv", header + "b,X,9"),
        ],
    )
    for _ in range(2):
        merged_df = loads.upsert_station_table(spark, input_dir, tmp_path)
        assert_rows(
            merged_df.select("station_id", "population", "action", "file_id"),
            [
                ("a", 1, "kept", None),
                ("b", None, "updated", 2),
                ("c", 5, "inserted", 2),
            ],
        )


def test_small_station_upsert_does_not_rewrite_large_table(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        station_table=[
            {"station_id": str(n), "agency": "X", "latitude": n / 7}
            for n in range(20_000)
        ],
        inbox_files=[
            (
                1,
                "station_csv",
                "station_id,agency\n" + "".join(f"{100 * n},Y\n" for n in range(200)),
            )
        ],
    )
    merged_df = loads.upsert_station_table(spark, input_dir, tmp_path)
    assert_rows(
        merged_df.groupBy("agency", "action").count(),
        [("X", "kept", 19_800), ("Y", "updated", 200)],
    )
    table_dirs = VersionedTable(spark, tmp_path / "stations").current_folders()
    assert [spark.read.parquet(path).count() for path in table_dirs] == [20_000, 200]


@pytest.mark.parametrize("in_folder", [False, True], ids=["table", "folder"])
def test_only_new_files_are_parsed_and_earlier_rejections_are_preserved(
    spark, tmp_path, in_folder
):
    header = "station_id,agency,population\n"
    parsed_file_counts = []
    file_contents = {
        5: header + "a,X,5\n,X,0",
        3: header + "a,X,3\nb,X,3",
        7: header + "b,X,7\nc,,0",
    }

    def make_spy(reader):
        def read_and_record(*args):
            scan = reader(*args)
            parsed_file_counts.append(scan.rows.select("file_id").distinct().count())
            return scan

        return read_and_record

    (tmp_path / "inbox/station_csv").mkdir(parents=True)
    write_tables(tmp_path, station_table=[{"station_id": "a", "agency": "X"}])
    inbox_rows = []
    for new_file_ids in ([5], [3, 7], []):
        inbox_rows += [
            (file_id, "station_csv", file_contents[file_id]) for file_id in new_file_ids
        ]
        for file_id in new_file_ids:
            (tmp_path / f"inbox/station_csv/{file_id} [a].csv").write_text(
                file_contents[file_id]
            )
        write_tables(tmp_path, **({} if in_folder else {"inbox_files": inbox_rows}))
        readers = tuple(map(make_spy, (parse_station_files, scan_station_files)))
        with mock.patch.dict(inbox._READERS, station_csv=readers):
            merged_df = loads.upsert_station_table(spark, tmp_path, tmp_path / "out")
    assert parsed_file_counts == [1, 2]
    assert_rows(
        merged_df.select("station_id", "population", "action"),
        [("a", 5, "updated"), ("b", 7, "inserted")],
    )
    rejected_df = VersionedTable(spark, tmp_path / "out/rejected/station_csv").read()
    assert_rows(rejected_df.select("reason"), [("no station_id",), ("no agency",)])


def test_census_refresh_needs_only_api_responses_and_ignores_stale_ones(
    spark, small_dir, tmp_path
):
    initial_rows = loads.refresh_station_census(spark, small_dir, tmp_path).collect()
    geoid = min(row.geoid for row in initial_rows if row.geoid)
    header = ["state", "county", "tract", "B01003_001E"]
    for file_id, population in [(10**9, "7"), (10**9 - 1, "8")]:
        response = json.dumps(
            [
                header,
                [geoid[:2], geoid[2:5], geoid[5:], population],
                ["99", "999", "999999", "1"],
            ]
        )
        responses_only_dir = write_tables(
            tmp_path / population, inbox_files=[(file_id, "acs_json", response)]
        )
        refreshed_df = loads.refresh_station_census(spark, responses_only_dir, tmp_path)
    is_updated_tract = F.col("geoid").eqNullSafe(geoid)
    assert_rows(
        refreshed_df.filter(~is_updated_tract),
        [row for row in initial_rows if row.geoid != geoid],
    )
    updated_df = refreshed_df.filter(is_updated_tract).select(
        "station", "population", "median_rent", "file_id"
    )
    assert_rows(
        updated_df,
        [(row.station, 7, None, 10**9) for row in initial_rows if row.geoid == geoid],
    )


def test_csv_round_trip_preserves_special_characters_and_numeric_precision(
    spark, tmp_path
):
    rng = random.Random(11)
    # Synthetic names that cover CSV quoting and escaping edge cases.
    names = [
        "NA",
        "null",
        " ",
        '"',
        '""',
        "\\",
        "#note",
        "a\r\nb",
        "\r",
        "\ufeffa",
        "",
        None,
        "x" * 5000,
    ]
    names += [
        "".join(rng.choices('a ,"\\\r\n\té#', k=rng.randint(1, 6))) for _ in range(600)
    ]
    numbers = [
        0.1 + 0.2,
        1e-320,
        sys.float_info.max,
        float(NO_ESTIMATE_SENTINEL),
        NAN,
        None,
    ]
    rows = [
        (name, rng.choice(numbers), 2**63 - 1 - i, name) for i, name in enumerate(names)
    ]
    stations_df = make_df(
        spark, "station string, latitude double, population bigint, agency string", rows
    )

    write_station_table(stations_df.limit(3), tmp_path / "new/folder")
    write_station_table(stations_df, tmp_path / "new/folder")
    expected = [
        [None if value == "" or value != value else value for value in row]
        for row in rows
    ]
    assert_rows(
        read_station_table(spark, tmp_path / "new/folder"), expected, tolerance=0
    )

    csv_reader_names = []
    for path in (tmp_path / "new/folder").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            csv_reader_names += [record["station"] for record in csv.DictReader(file)]
    assert sorted(csv_reader_names) == sorted(name or "" for name in names)


def test_rebuild_overwrites_station_table(spark, small_dir, tmp_path):
    initial_rows = stations.build_station_table(spark, small_dir, tmp_path).collect()
    stations.build_station_table(spark, small_dir, tmp_path)
    assert_rows(
        read_station_table(spark, tmp_path / stations.TABLE_FOLDER), initial_rows
    )
