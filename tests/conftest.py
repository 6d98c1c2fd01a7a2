"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from holdfast.execution import session_builder
from tests.odd_rows import EDGE_CASE_ROWS
from tests.samples import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a non-UTC time zone, since results must not depend on the time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(
            "spark.sql.warehouse.dir", os.fspath(tmp_path_factory.mktemp("warehouse"))
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that results span shuffle partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Reduce the input split size so that even small files are read by several tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    tables = {
        name: pq.read_table(Path(sample_dir(), f"{name}.parquet")).to_pylist() + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)
