"""Shared fixtures for the Spark session and input data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward_tables import EdgeCaseTableGenerator, write_tables
from viewtide.session import build_session, overridden
from viewtide.sources.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    settings["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[*]", settings | {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that joins are planned as they would be on large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(sample_dir) -> str:
    """Return the path of the small sample with nulls, duplicate rows and duplicate keys, or skip if it is absent."""
    if not (data_dir := Path(sample_dir).with_name("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder called odd")
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes lists of rows as input tables in a temporary directory."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )
