"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pantau.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "pantau-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
              "spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def work(spark) -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
