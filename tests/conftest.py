"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyweave.session import SLICE_ROWS_SETTING, build_session, configured
from tests.support.tables import make_edge_case_rows, worked_example, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Treat a key with a dozen rows as hot so that small inputs exercise skew handling."""
    with configured(spark, {SLICE_ROWS_SETTING: "4"}):
        yield


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_rows(seed=7))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("example"), **worked_example())
