"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from orderrisk.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(os.path.join(root, "sf0.001")), root
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="orderrisk-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "orderrisk-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
