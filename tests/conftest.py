"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from vitalstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with one task retry and a time zone that must not affect results."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory with the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables covering edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory in which every table has its schema but no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a data directory factory that takes rows by table name. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    """Return a warehouse path that does not exist yet."""
    return str(tmp_path / "warehouse")
