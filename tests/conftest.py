"""Shared fixtures for the Spark session and test datasets."""

import os
from functools import partial

import hypothesis
import pytest

from millrace.session import build_session
from millrace.sources.tables import as_table
from tests.odd_tables import write_tables
from tests.support import settings

# Each example triggers Spark jobs, so tests use a few examples with many values each.
hypothesis.settings.register_profile(
    "spark", max_examples=6, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "millrace-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from literal rows and a DDL schema."""
    return partial(as_table, spark)


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path string under ``tmp_path``."""
    return lambda name: str(tmp_path / name)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), like=small_tables, empty=False)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, small_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), like=small_tables, empty=True)


@pytest.fixture(params=["medium", "odd", "empty"])
def any_tables(request, spark):
    """Yield each dataset directory. The edge-case dataset is read in an unusual time zone."""
    time_zone = "Australia/Lord_Howe" if request.param == "odd" else "UTC"
    with settings(spark, {"spark.sql.session.timeZone": time_zone}):
        yield request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate joins between large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
