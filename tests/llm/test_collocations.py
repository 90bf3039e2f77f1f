"""Tests for phrase counting and collocation mining. The languages are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_table
from tests.llm.corpora import (
    make_edge_case_rows,
    run_sql_on_documents,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from viewtide.llm import collocations, phrase_counts, queries
from viewtide.llm.collocations import (
    mine_collocations,
    top_collocations,
    with_part_counts,
)
from viewtide.llm.phrase_counts import count_phrases
from viewtide.statements import load_statement

COUNTS_SCHEMA = "lang string, phrase string, count long"


def _make_skewed_corpus() -> list[tuple]:
    """Build a small-vocabulary corpus in which one word makes up a third of the text.

    Some words share a prefix or contain a character that sorts before the space.
    """
    rng = random.Random(1)
    terms = ["the"] * 6 + [
        "The",
        "the\x01",
        "then",
        "É",
        "é",
        "😀",
        "a\xa0b",
        "New York",
        "kept as one whole run here",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", " ; "]
    texts = (
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randrange(200))
        )
        for _ in range(150)
    )
    return [
        (doc_id, text, rng.choice(["aa", "a a", "", None, "und"]))
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()


def _reference_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + size)
                for i in range(len(words))
                for size in range(6)
                if i + size <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(words[start:end]))
                for start, end in spans
            )
    return counts


def _reference_collocations(
    counts: Counter, min_count: int, subsumed_percent: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * parent_count >= subsumed_percent * counts[lang, words[start:end]]
    }
    rows = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        rows.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("min_count, percent", [(3, 100), (12, 60)])
def test_collocations_match_brute_force(spark, min_count, percent):
    result_df = mine_collocations(
        with_conflicting_columns(table(spark, _make_skewed_corpus())),
        min_count,
        subsumed_percent=percent,
    )
    expected = _reference_collocations(
        _reference_counts(_make_skewed_corpus()), min_count, percent
    )
    assert len(expected) > 200
    assert values(result_df) == expected


def test_counts_are_exact_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_MOST_BITS", 64)
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in _reference_counts(_make_skewed_corpus()).items()
        if n >= 300
    ]
    assert values(count_phrases(table(spark, _make_skewed_corpus()), 300, 5)) == sorted(
        expected
    )


def test_products_beyond_64_bits_are_exact_and_plan_uses_sort_merge_join(
    spark, no_docs, monkeypatch
):
    total = 10**15 + 37
    left = 10**14 + 3
    right = 10**13 + 7
    count = 10**13 - 1
    counts_df = table(
        spark,
        [
            ("aa", "", total),
            ("aa", "x", left),
            ("aa", "y", right),
            ("aa", "x y", count),
        ],
        COUNTS_SCHEMA,
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert values(mine_collocations(no_docs)) == [
        ("aa", "x y", count, left, right, total, 1000 * count * total // (left * right))
    ]
    plan = with_part_counts(counts_df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search("HashJoin|HashAggregate", plan)


def test_ties_are_broken_by_count_then_byte_order(spark):
    rows = [
        ("aa", "😀 a", 5, 7),
        ("aa", "\uffff a", 5, 7),
        ("aa", "z z", 6, 7),
        ("aa", "a a", 9, 6),
    ]
    rows.append(("ee", "b b", 1, 1))
    ranked_df = top_collocations(
        table(spark, rows, "lang string, phrase string, a long, score long"), 3
    )
    expected = [
        ("aa", 1, "z z"),
        ("aa", 2, "\uffff a"),
        ("aa", 3, "😀 a"),
        ("ee", 1, "b b"),
    ]
    assert values(ranked_df, "lang", "rank", "phrase") == expected


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        load_statement("phrase_collocations"),
        queries.read_table(spark, sample_dir, "documents"),
    )
    assert_same_table(
        queries.phrase_collocations(spark, sample_dir).toArrow(), expected
    )


def test_input_without_rows_or_words_returns_no_rows(spark, no_docs):
    assert mine_collocations(no_docs).collect() == []
    assert (
        mine_collocations(table(spark, [(1, None), (2, " . ")]), min_count=1).collect()
        == []
    )
