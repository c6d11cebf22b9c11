"""Tests for the streaming jobs: late data, restarts and micro-batch replay."""

from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railshed.model.classifier import StationClassifier, score
from railshed.plans import census_sql
from railshed.schemas import TABLE_SCHEMAS
from railshed.sources.tables import read_table
from railshed.streaming import census, hourly, repeats, scoring
from railshed.streaming.runner import read_stream, open_result_table
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    stop_after_commit,
    stop_before_commit,
    read_table_rows,
)


class StreamHarness:
    """Writes files to a source directory and restarts the streaming query to process them."""

    def __init__(self, spark, base_dir, table_name, start):
        self.spark = spark
        self.table = table_name
        self.start = start
        self.inbox = base_dir / "inbox"
        self.out = base_dir / "out"
        self.inbox.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[self.table], rows),
                self.inbox / file_name,
            )
        stream_df = read_stream(self.spark, self.inbox, self.table, files_per_batch=1)
        self.start(stream_df, output_dir=self.out).awaitTermination()

    def result(self):
        return open_result_table(self.spark, self.out).read()


def make_hourly_row(
    day_hour, riders, latitude=None, complex_id="1", record=1, published=1
):
    timestamp = f"2024-10-{day_hour}:00:00"
    return (
        record,
        complex_id,
        "X",
        latitude,
        None,
        timestamp,
        riders,
        None,
        datetime(2025, 1, published),
    )


parametrize_crash_points = pytest.mark.parametrize(
    "stop", [stop_before_commit, stop_after_commit]
)


@parametrize_crash_points
def test_daily_totals_count_late_rows_exactly_once_after_crash(spark, tmp_path, stop):
    harness = StreamHarness(spark, tmp_path, "feed_hourly", hourly.start_daily_totals)
    harness.deliver([make_hourly_row("01T08", "5"), make_hourly_row("20T08", "n/a")])
    with stop(2), pytest.raises(StreamingQueryException):
        harness.deliver([make_hourly_row("01T08", "5")])
    harness.deliver([make_hourly_row("99T08", "7")])
    assert_rows(
        harness.result().select("service_date", "ridership", "row_count"),
        [(date(2024, 10, 1), 10.0, 2), (date(2024, 10, 20), 0.0, 1)],
    )


@parametrize_crash_points
def test_late_earlier_row_updates_coordinates_and_day_spanning_batches_counts_once(
    spark, tmp_path, monkeypatch, stop
):
    monkeypatch.setattr("railshed.sources.stored.MAX_CHANGED_SHARE", 100)
    harness = StreamHarness(
        spark, tmp_path, "feed_hourly", hourly.start_hourly_ridership
    )
    harness.deliver(
        [
            make_hourly_row("09T08", "4", "41"),
            make_hourly_row("09T08", "3", complex_id="2"),
        ]
    )
    with stop(2), pytest.raises(StreamingQueryException):
        harness.deliver([make_hourly_row("09T09", "6", "39")])
    harness.deliver([make_hourly_row("01T08", "20", "42")])
    assert_rows(
        harness.result().select(
            "station_complex_id", "avg_boardings_per_day", "latitude", "day_count"
        ),
        [("1", 15.0, 42.0, 2), ("2", 3.0, None, 1)],
    )
    table = open_result_table(spark, harness.out)
    assert [spark.read.parquet(path).count() for path in table.current_folders()] == [
        2,
        1,
        1,
    ]
    assert table.applied_loads() == ["batch@2"]


def test_deduplicates_across_restarts_and_keeps_revisions(spark, tmp_path):
    original = make_hourly_row("xx", "1")
    revision = make_hourly_row("xx", "2", published=9)
    other_record = make_hourly_row("xx", "1", record=2)
    harness = StreamHarness(spark, tmp_path, "feed_hourly", hourly.start_drop_repeats)
    harness.deliver([original, original], [revision])
    harness.deliver([original, other_record, revision])
    assert_rows(
        spark.read.parquet(f"{harness.out}/records"), [original, revision, other_record]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (harness.out / "checkpoint/offsets/0").read_text()
    )


def test_metrics_are_cumulative_not_averaged_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "scored", scoring.start_score_metrics)
    harness.deliver([("s", "a", "test", 1.0, 0.9)] * 3)
    assert_rows(harness.result().select("n", "accuracy"), [(3, 1.0)])
    harness.deliver([("s", "a", "test", 1.0, 0.5), ("s", "a", None, 1.0, 0.5)])
    assert_rows(harness.result().select("n", "accuracy", "f1"), [(4, 0.75, 6 / 7)])


def test_streaming_census_enrichment_matches_batch_result(spark, small_dir, tmp_path):
    def start_query(stream_df, output_dir):
        tracts_df, acs_df = (
            read_table(spark, small_dir, name) for name in ("tracts", "acs")
        )
        return census.start_stop_census(stream_df, tracts_df, acs_df, output_dir)

    stops = read_table_rows(small_dir, "stops")
    harness = StreamHarness(spark, tmp_path, "stops", start_query)
    with stop_after_commit(1), pytest.raises(StreamingQueryException):
        harness.deliver(stops[50:])
    harness.deliver(stops[:50])
    assert_matches_sql(
        harness.result().drop("latitude", "longitude"),
        small_dir,
        census_sql.ATTACH_CENSUS,
    )


def test_station_score_is_independent_of_micro_batch(spark, small_dir, tmp_path):
    classifier, prepared_df = StationClassifier.fit(
        read_table(spark, small_dir, "station_table")
    )
    classifier.save(tmp_path / "model")

    def start_query(stream_df, output_dir):
        return scoring.start_station_scoring(stream_df, tmp_path / "model", output_dir)

    stations = [
        row | {"avg_boardings_per_day": None}
        for row in read_table_rows(small_dir, "station_table")
    ]
    harness = StreamHarness(spark, tmp_path, "station_table", start_query)
    harness.deliver(stations[:1], [])
    harness.deliver(stations[1:])
    training_scores_df = score(classifier.network, prepared_df).select(
        harness.result().columns
    )
    assert_rows(harness.result(), training_scores_df.collect(), tolerance=1e-12)


def test_deduplication_handles_null_keys_without_state_operators(spark, tmp_path):
    def start_query(stream_df, output_dir):
        queries.append(hourly.start_drop_repeats(stream_df, output_dir))
        return queries[-1]

    queries = []
    payload = make_hourly_row("xx", "1")[1:-1]
    rows = [
        (record_id, *payload, published_at)
        for record_id in (None, 0, 7)
        for published_at in (None, datetime(2024, 10, 6, 2, 30))
    ]
    harness = StreamHarness(spark, tmp_path, "feed_hourly", start_query)
    harness.deliver(rows[:2] + rows[5:], [])
    harness.deliver(rows * 2)
    assert_rows(spark.read.parquet(f"{harness.out}/records"), rows)
    assert not queries[-1].lastProgress["stateOperators"]


@pytest.mark.parametrize("step", ["publish_json", "rename"])
@pytest.mark.parametrize("step_is_done", [False, True])
def test_mid_batch_crash_does_not_lose_or_duplicate_records(
    spark, tmp_path, step, step_is_done
):
    original_step = getattr(repeats, step)

    def simulate_crash(*args):
        if step_is_done:
            original_step(*args)
        raise InterruptedError("stopped by the test")

    rows = [make_hourly_row("xx", "1", record=i, published=1 + i % 2) for i in range(6)]
    harness = StreamHarness(spark, tmp_path, "feed_hourly", hourly.start_drop_repeats)
    with mock.patch.object(repeats, step, simulate_crash), pytest.raises(
        StreamingQueryException
    ):
        harness.deliver(rows[:4])
    harness.deliver(rows[2:])
    assert_rows(spark.read.parquet(f"{harness.out}/records"), rows)


def test_deduplication_skips_files_for_other_days_or_ids(spark, tmp_path):
    rows = [
        make_hourly_row("xx", "1"),
        make_hourly_row("xx", "1", record=2),
        make_hourly_row("xx", "2", published=9),
    ]
    harness = StreamHarness(spark, tmp_path, "feed_hourly", hourly.start_drop_repeats)
    harness.deliver(rows[:1])
    (part_file,) = (harness.out / "records").glob("part-*")
    original_bytes = part_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    part_file.write_bytes(bytes(len(original_bytes)))
    harness.deliver(rows[1:])
    part_file.write_bytes(original_bytes)
    assert_rows(spark.read.parquet(f"{harness.out}/records"), rows)


def test_rejects_output_dir_with_file_sink_metadata_log(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "feed_hourly", hourly.start_drop_repeats)
    (harness.out / "records/_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="new output folder"):
        harness.deliver([make_hourly_row("xx", "1")])
