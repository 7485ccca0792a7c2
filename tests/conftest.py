"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from pagehop.session import build_session
from tests import awkward_tables
from tests.graphs import SMALL_LINKS, SMALL_TITLES, make_graph


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "pagehop-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            # Use a non-UTC zone to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def small_graph(spark):
    return make_graph(spark, SMALL_LINKS, SMALL_TITLES.items())
