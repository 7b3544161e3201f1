"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and odd table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from solvent.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]",
        app_name="solvent-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
