"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.rows import Inbox
from tillhouse.session import MIN_PIECE_ROWS_SETTING, overriding

# Small test inputs need little memory and do not benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-Xmn600m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillhouse-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        # Lets streaming queries share generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Neither UTC nor the shop's time zone, to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Exercise the hot-key code path even on small inputs.
        .config(MIN_PIECE_ROWS_SETTING, "5")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def few_state_stores(spark):
    """Reduce shuffle partitions for modules with many micro-batches, where per-partition commits dominate."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    """An input directory in which all tables exist and are empty."""
    return Inbox(spark, tmp_path / "input")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> Inbox:
    """An input directory with a small shop dataset of edge-case rows."""
    input_dir = Inbox(spark, tmp_path_factory.mktemp("odd_shop"))
    input_dir.add(**generate_edge_case_tables())
    return input_dir


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory with the sample shop dataset at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])
