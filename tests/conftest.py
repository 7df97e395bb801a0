"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from faultline.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparison import session_with_limits

FLEET_SCALES = ("sf0.001", "sf0.01", "sf0.1", "odd")


def pytest_addoption(parser):
    parser.addoption(
        "--fleet",
        default="sf0.01",
        choices=FLEET_SCALES,
        help="which folder of TEST_DATA_DIR to use",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--fleet")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session whose low limits force the large-table code paths, such as range partitioning and salting."""
    session = session_with_limits(
        spark, broadcast_bytes=0, window_rows=40, task_rows=60
    )
    # The edge-case tables contain timestamps in this time zone's DST gap, which must not affect any result.
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)
