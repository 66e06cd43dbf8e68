"""Shared fixtures. `TEST_DATA_DIR` points to the directory of generated datasets.

Fixtures that write tables depend on `spark` because parsing schemas requires an active session.
"""

import os
from pathlib import Path

import pytest

from modelyard.session import build_session
from modelyard.sources.store import Store
from modelyard.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = build_session("modelyard tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Small hand-written edge-case tables with nulls, duplicates, ties and malformed values."""
    tables = {name: getattr(odd_tables, name)() for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))
