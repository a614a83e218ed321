"""Shared fixtures: one local Spark session and the delivered test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from transferlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="transferlake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transferlake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="transferlake-test-")
