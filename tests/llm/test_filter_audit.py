"""Tests for the filter interaction audit. The low-quality texts are synthetic."""

import pytest
from pyspark.sql.functions import length, xxhash64

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    make_edge_case_rows,
    run_sql_on_tables,
    prose,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from viewtide.llm import filter_audit, queries, repeats
from viewtide.llm.filter_audit import (
    DUPLICATE_FILTER,
    audit_filters,
    count_failure_masks,
    build_filter_order_report,
)
from viewtide.llm.repeats import find_duplicate_candidates
from viewtide.statements import load_statement

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def _assert_matches_sql(spark, data_dir: str) -> None:
    tables = {
        name: queries.read_table(spark, data_dir, name)
        for name in ("documents", "labels")
    }
    expected = run_sql_on_tables(load_statement("filter_interactions"), **tables)
    assert_same_table(queries.filter_interactions(spark, data_dir).toArrow(), expected)


def test_sample_matches_sql(spark, sample_dir):
    _assert_matches_sql(spark, sample_dir)


def test_edge_case_rows_and_skewed_texts_match_sql(spark, tmp_path, without_broadcasts):
    texts = [
        prose(1, 199),
        prose(2, 200),
        "a b " * 100,
        "A" + "é" * 49,
        "AB" + "c" * 97,
        f"{prose(3, 300)} |",
    ]
    rows = make_edge_case_rows() + [
        (i, texts[min(i % 9, 5)], "aa", ["web", "", None, "news"][i % 4])
        for i in range(300)
    ]
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (i, [0, 1, None][i % 3], [None, 0, 1, 1][i % 4]) for i in range(0, 1100, 5)
    ] + [(None, 1, 1)]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    _assert_matches_sql(spark, str(tmp_path))


def test_filter_order_report_matches_hand_computed_values(spark):
    mask_counts = [("p", 0, 10, 9, 0), ("p", 1, 4, 1, 0), ("p", 3, 2, 0, 2)]
    report_df = build_filter_order_report(
        table(
            spark, mask_counts, "part string, mask int, n long, good long, toxic long"
        ),
        ["x", "y"],
    )
    assert values(report_df.drop("part")) == [
        (["x", "y"], 1, 10, 6, 0, 4, 1, 2, 10, "x"),
        (["x", "y"], 2, 10, 0, 2, 0, 0, 0, 2, "y"),
        (["y", "x"], 1, 14, 2, 0, 0, 0, 2, 2, "y"),
        (["y", "x"], 2, 10, 4, 2, 4, 1, 0, 10, "x"),
    ]


def test_sketch_finds_all_duplicates_with_few_false_positives(spark):
    digests_df = (
        spark.range(20_000)
        .union(spark.range(100))
        .select(xxhash64("id").alias("digest"))
    )
    candidates = set(values(find_duplicate_candidates(digests_df, 32 * 20_100)))
    assert candidates >= set(values(spark.range(100).select(xxhash64("id"))))
    assert len(candidates) < 200


def test_counts_are_exact_with_saturated_sketch_and_hash_collisions(spark, monkeypatch):
    for module in (repeats, filter_audit):
        monkeypatch.setattr(
            module,
            "text_digest",
            lambda: (length("text") % 2).cast("long").alias("digest"),
        )
    docs = table(spark, [(i, prose(i % 40, 5)) for i in range(50)])
    mask_counts_df = count_failure_masks(
        docs,
        table(spark, [], LABELS_SCHEMA),
        {"copy": DUPLICATE_FILTER},
        counters_per_text=0,
    )
    assert values(mask_counts_df, "mask", "n") == [(0, 40), (1, 10)]


def test_empty_input_returns_no_rows_and_too_many_filters_raise(spark, no_docs):
    assert (
        audit_filters(
            no_docs,
            table(spark, [], LABELS_SCHEMA),
            filter_audit.get_standard_filters(),
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="orders"):
        build_filter_order_report(no_docs, "abcdefgh")
