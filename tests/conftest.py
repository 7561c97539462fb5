"""Shared fixtures: one local Spark session and small input folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import data_root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rungs-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rungs-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root("odd")


def new_folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)
