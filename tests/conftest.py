"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from regvault.runtime.session import create_session
from tests.support.tables import write_tables

# The tests run thousands of tiny jobs, which are faster with only the JVM's C1 compiler.
JVM_OPTIONS = "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "4",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone, so the tests use one far from UTC.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("_JAVA_OPTIONS", JVM_OPTIONS)
    session = create_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(spark, tmp_path):
    """Return a factory that writes the given rows as tables, leaving all other tables empty."""
    return lambda **rows: write_tables(tmp_path / "tables", **rows)
