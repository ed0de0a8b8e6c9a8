"""Shared fixtures for the Spark session and test directories."""

import os
from pathlib import Path

import pytest

from pacehouse.session import build_session
from pacehouse.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path) -> str:
    """Return the directory where a test writes its input tables."""
    return str(tmp_path / "source")


@pytest.fixture
def root(tmp_path) -> str:
    """Return the root directory of a test's warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, source, root) -> Warehouse:
    return Warehouse(spark, source, root)
