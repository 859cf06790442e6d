"""Shared Spark session and table folders for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stellate.session import apply_recommended_conf


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stellate-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("stellate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = apply_recommended_conf(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
