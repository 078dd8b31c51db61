"""Shared pytest fixtures, including the Spark session and the input tables for job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from modelframe.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, MODEL_BYTES_KEY
from modelframe.tuning.grids import DEFAULT_RANGES, Range
from tests.support import InputTables, write_dirty_tables, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="folder under TEST_DATA_DIR to use as it is, instead of a roughened sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Disable codegen: the inputs are tiny, so compiling each query would take far longer than running it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.wholeStage", "false")
        .config("spark.sql.codegen.factoryMode", "NO_CODEGEN")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    root = Path(os.environ["TEST_DATA_DIR"])
    if name := request.config.getoption("--tables"):
        return InputTables(spark, root / name)
    return InputTables(
        spark, write_dirty_tables(root / "sf0.01", tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture
def fewer_trees(monkeypatch):
    """Cap searches at 200 trees instead of 2,000, keeping all candidates and folds."""
    monkeypatch.setitem(DEFAULT_RANGES, "trees", Range(20, 200))


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    thresholds = {BROADCAST_BYTES_KEY: "0", MODEL_BYTES_KEY: "0", GROUP_ROWS_KEY: "40"}
    sql_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds | sql_conf):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test on both the small-data and the large-data code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
