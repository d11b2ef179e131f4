"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.support import Lake
from tidebook.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a large, fractional-hour UTC offset to expose any dependence on its time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path of a dataset with enough accounts to measure model accuracy meaningfully."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "raw")
