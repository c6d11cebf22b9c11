"""Tests for the command-line interface."""

import pytest

from railshed import cli
from railshed.streaming.runner import open_result_table
from tests.helpers import assert_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert "build_station_table" in cli.JOBS
    assert all(name in help_text for name in cli.JOBS)


def test_job_that_writes_output_requires_output_dir(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "build_station_table", small_dir])
    assert "--output-dir" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inbox", scored=[("s", "a", "test", 1.0, 0.9)])
    cli.main(["stream", "score_metrics", input_dir, "--output-dir", f"{tmp_path}/out"])
    assert_rows(
        open_result_table(spark, tmp_path / "out").read().select("n", "tp"), [(1, 1)]
    )
