"""Shared fixtures: one local Spark session for the whole run, and the folder
of exported test tables.

The session runs in a non-UTC zone on purpose, so any dependence on the
session zone shows up as a wrong time.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tickvault-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickvault-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark):
    from tickvault import MarketStore
    from tickvault.sources.workspace import new_run_folder

    return MarketStore.create(spark, new_run_folder(spark, "test-store"))
