"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tenderfx.operators.joins import MAX_BROADCAST_ROWS_CONF
from tenderfx.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow one retry per task, as on a cluster that loses an executor.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), like=sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), like=sample_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    overrides = {
        MAX_BROADCAST_ROWS_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
