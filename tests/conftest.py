"""Shared pytest fixtures for the Spark session and input folders."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.planted_tables import make_synthetic_tables
from tests.support import get_sample_data_path, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that retries failed tasks once and uses mismatched time zones to expose date shifts."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    java = session._jvm.java
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("America/Los_Angeles"))
    java.lang.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample dataset."""
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a folder of small edge-case tables with nulls, duplicates and boundary values."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """Return a folder of synthetic tables whose volume follows known calendar patterns."""
    return write_inputs(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request):
    """Resolve an input folder fixture by name, for indirect parametrization."""
    return request.getfixturevalue(request.param)
