"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from swellframe import Store, build_session, limits
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> str:
    """Return a directory of realistic tables. Set TEST_TABLES to select another dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("tables"), make_edge_case_tables())


@pytest.fixture(params=["given_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), clock=lambda: dt.datetime(2024, 3, 1))


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Lower the limits so that small inputs exercise the code paths meant for large ones."""
    settings = {
        limits.BROADCAST_BYTES.setting: "0",
        limits.LISTED_AXIS_VALUES.setting: "3",
        limits.LINKS_PER_TASK.setting: "8",
        limits.CALLS_PER_BLOCK.setting: "12",
        limits.POINTS_PER_SQUARE.setting: "4",
        limits.BOX_OVERLAP.setting: "0",
        limits.CYCLES_PER_PIECE.setting: "2",
        limits.PUSHED_KEYS.setting: "1",
        limits.POSTINGS_PER_SLICE.setting: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request) -> None:
    """Run a test once with the default limits and once with ``tiny_limits``."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
