"""Shared Spark session and table folders for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("tabforest-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabforest-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tabforest-test-")


T0 = datetime(2026, 1, 1)


def make_files(spark, rows):
    """A file list from ``(file_id, path, kind, arrived_at)`` tuples."""
    return spark.createDataFrame(
        rows, "file_id bigint, path string, kind string, arrived_at timestamp_ntz")


def make_lines(spark, files: dict[int, list[str]]):
    """A line table from ``{file_id: [line text, ...]}``, numbered from 1."""
    rows = [(fid, i + 1, text) for fid, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, text string")
