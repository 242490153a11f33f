"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from fleetlens.session import build_session, temporary_conf
from fleetlens.sources.inputs import SCHEMAS
from tests.builders import write_input
from tests.messy_fleet import messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in neither UTC nor the fleet's time zone, to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins, so that queries are planned as for large inputs."""
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of the smallest sample, which covers one week of fleet feeds."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Write small input tables covering many edge cases and return their directory."""
    data_dir = tmp_path_factory.mktemp("messy")
    for table_name, rows in messy_tables().items():
        write_input(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write every input table with no rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_input(data_dir, table_name, [])
    return str(data_dir)
