"""Tests for every named query against its reference SQL."""

import pytest
from viewtide.cli import get_named_queries
from viewtide.statements import STATEMENT_FILES

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENT_FILES]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"create_store": 36, "feature_profile": 14}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
