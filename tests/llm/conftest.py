"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpora import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
