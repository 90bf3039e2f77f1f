"""Tests that run every corpus query on sample data containing nulls and duplicate rows."""

import pytest

from viewtide.llm import queries

ROW_PRESERVING_QUERIES = {
    "documents": (
        queries.language_mixtures,
        queries.toxicity_scores,
        queries.quality_outliers,
        queries.bpe_round_trip,
        queries.balanced_shards,
        queries.near_duplicate_groups,
        queries.pseudo_likelihood,
    ),
    "pages": (queries.page_main_text, queries.url_verdicts),
}
OTHER_QUERIES = (
    queries.source_mixture,
    queries.nearest_neighbours,
    queries.filter_interactions,
    queries.phrase_collocations,
)


@pytest.mark.parametrize(
    "name, query",
    [
        (name, query)
        for name, table_queries in ROW_PRESERVING_QUERIES.items()
        for query in table_queries
    ],
)
def test_returns_one_result_per_input_row(spark, odd_dir, name, query):
    results = query(spark, odd_dir).collect()
    input_rows = queries.read_table(spark, odd_dir, name).collect()
    assert sorted(row[0] for row in results) == sorted(row[0] for row in input_rows)


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_reports_have_distinct_rows(spark, odd_dir, query):
    results = query(spark, odd_dir).collect()
    assert len(set(results)) == len(results) > 0
