"""Shared fixtures: one local Spark session per test run and the test data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd table folders. The
session runs in a non-UTC time zone on purpose: results must not depend on the session zone.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="viewpulse-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("viewpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch_dir, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    yield session
    session.stop()
