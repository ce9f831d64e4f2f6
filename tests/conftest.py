"""Shared fixtures: one Spark session per test run, data folders, comparers."""

from __future__ import annotations

import os
import tempfile

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from tallyloom.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]", app_name="tallyloom-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g",
                    "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def out_dir() -> str:
    """A fresh output path that does not exist yet."""
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
