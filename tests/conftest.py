"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from railshed.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Sydney's DST transition on 2024-10-06 skips an hour, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("railshed-tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _prepare_data_dir(dataset: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / dataset
    if dataset == "odd" and not dataset_dir.is_dir():
        pytest.skip("the tables with extra nulls and repeats are not installed")
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    """Run against both the medium dataset and its variant with extra nulls and duplicate rows."""
    return _prepare_data_dir(request.param)


@pytest.fixture(scope="session")
def medium_dir():
    return _prepare_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _prepare_data_dir("sf0.001")
