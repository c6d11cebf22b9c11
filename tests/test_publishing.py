"""Tests that publishing the station table takes a constant number of file system calls and is crash-safe."""

from unittest import mock

import pytest

from railshed.sources import folders, publishing
from railshed.sources.station_table import (
    is_published,
    read_station_table,
    write_station_table,
)
from tests.helpers import assert_rows

OLD, NEW = range(0, 20), range(100, 130)


def table(spark, ids, num_files=4):
    return spark.range(ids.start, ids.stop, 1, num_files)


def assert_published_ids(spark, path, ids):
    assert_rows(spark.read.csv(str(path), header=True), [(str(n),) for n in ids])


def fail_after_renames(max_renames):
    completed_renames = []

    def failing_rename(spark, path, new_path):
        if len(completed_renames) == max_renames:
            raise InterruptedError("stopped by the test")
        completed_renames.append(folders.rename(spark, path, new_path))

    return mock.patch.object(publishing, "rename", failing_rename)


@pytest.mark.parametrize(("renames", "survivor"), [(0, OLD), (1, NEW), (2, NEW)])
def test_interrupted_swap_leaves_complete_table(spark, tmp_path, renames, survivor):
    path = tmp_path / "stations"
    write_station_table(table(spark, OLD), path)
    with fail_after_renames(renames), pytest.raises(InterruptedError):
        write_station_table(table(spark, NEW), path)
    assert_rows(read_station_table(spark, path), [(n,) for n in survivor])
    publishing.recover_interrupted_publish(spark, path)
    assert_published_ids(spark, path, survivor)


def test_rerun_completes_interrupted_swap_and_retains_previous_version(spark, tmp_path):
    path = tmp_path / "stations"
    with fail_after_renames(1), pytest.raises(InterruptedError):
        write_station_table(table(spark, OLD), path)
    write_station_table(table(spark, NEW), path)
    assert_published_ids(spark, path, NEW)
    assert_published_ids(spark, *tmp_path.glob("_stations.versions/*"), OLD)


def test_failed_first_write_publishes_nothing(spark, tmp_path):
    failing_df = table(spark, OLD).selectExpr(
        "IF(id = 7, raise_error('disk lost'), id) AS id"
    )
    with pytest.raises(Exception, match="disk lost"):
        write_station_table(failing_df, tmp_path / "stations")
    assert not is_published(spark, tmp_path / "stations")
    with pytest.raises(FileNotFoundError):
        read_station_table(spark, tmp_path / "stations")


def test_file_system_call_count_is_independent_of_file_count(spark, tmp_path):
    def count_fs_calls(num_files):
        write_station_table(table(spark, NEW, num_files), tmp_path / str(num_files))
        with mock.patch.object(folders, "_locate", wraps=folders._locate) as locate_spy:
            write_station_table(table(spark, NEW, num_files), tmp_path / str(num_files))
        assert len(list(tmp_path.glob(f"{num_files}/*.csv"))) == num_files
        return locate_spy.call_count

    assert count_fs_calls(1) == count_fs_calls(30)


def test_table_can_be_overwritten_by_dataframe_derived_from_it(spark, tmp_path):
    path = tmp_path / "with space"
    write_station_table(table(spark, OLD), path)
    write_station_table(read_station_table(spark, path).filter("id < 5"), path)
    assert_published_ids(spark, path, range(5))


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_station_table(table(spark, OLD), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
