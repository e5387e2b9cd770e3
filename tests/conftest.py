"""Fixtures for the shared Spark session and the input table directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, generate_extreme_value_tables
from tests.support import write_tables
from tickweave.streaming.runner import (
    IN_MEMORY_STORE,
    STATE_PARTITIONS_SETTING,
    STATE_STORE_SETTING,
)

# The suite runs hundreds of short queries, so the JVM's optimising JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(STATE_PARTITIONS_SETTING, "3")
        .config(STATE_STORE_SETTING, IN_MEMORY_STORE)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that a symbol's rows span several tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables with ties, duplicates, hot keys, boundary timestamps and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(spark, tmp_path_factory):
    """Write edge-case tables that also have timestamps centuries apart and minimum and maximum ids."""
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_extreme_value_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case directories."""
    return request.getfixturevalue(request.param)
