"""Tests for near-duplicate grouping against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpora import run_sql_on_documents, prose, table
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.crossing_links import find_cross_component_links
from viewtide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from viewtide.llm.signatures import SIGNATURE_LENGTH, super_minhash
from viewtide.llm.tokens import Ragged, mix
from viewtide.llm.union_find import UnionFind, find_connected_components
from viewtide.statements import load_statement


def _replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql_on_documents(
        load_statement("near_duplicate_groups"),
        queries.read_table(spark, sample_dir, "documents"),
    )
    assert_same_table(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


def test_hard_cases_match_sql(spark, without_broadcasts):
    rng = random.Random(1)
    base_words = prose(1, 200).split()
    long_words = prose(2, 600).split()
    near_threshold = [
        _replace_random_words(base_words, rng.randint(2, 6), rng) for _ in range(150)
    ]
    sliding_windows = [long_words[start : start + 100] for start in range(0, 500, 10)]
    shared_prefix = [
        prose(3, 80).split() + prose(n, rng.randint(5, 40)).split()
        for n in range(10, 110)
    ]
    at_and_below_threshold = [
        prose(seed, n).split() for seed, n in ((4, 104), (4, 79), (5, 104), (5, 78))
    ]
    texts = [
        " ".join(words)
        for words in near_threshold
        + sliding_windows
        + shared_prefix
        + at_and_below_threshold
    ]
    texts += [prose(6)] * 100 + [
        "Two Words",
        "two\twords ",
        "two words more",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    docs = table(spark, list(enumerate(texts)))
    assert_same_table(
        group_near_duplicates(docs).toArrow(),
        run_sql_on_documents(load_statement("near_duplicate_groups"), docs),
    )


def test_cluster_split_across_blocks_preserves_connectivity(spark):
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(40), 31), *range(100 * n, 100 * n + rng.choice([1, 2, 20]))}
        for n in range(1, 121)
    ]
    components = [0 if node < 40 else node for node in range(120)]
    rows = [
        (node, sorted(shingle_sets[node]), components[node], 7) for node in range(120)
    ]
    clusters = table(
        spark, rows, "node long, shingles array<long>, component long, cluster long"
    )
    actual, expected = UnionFind(), UnionFind()
    for a, b in find_cross_component_links(clusters, 75, block_shingles=500).collect():
        actual.union(a, b)
    for a, b in combinations(range(120), 2):
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            expected.union(components[a], components[b])
    assert len(expected.links()) > 0
    assert list(map(actual.find, components)) == list(map(expected.find, components))


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    elements = mix(np.arange(40 * 2000, dtype=np.uint64)).reshape(2000, 40)
    left, right = (
        super_minhash(Ragged.from_lengths(subset.ravel(), [30] * 2000))
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.25 / SIGNATURE_LENGTH


def test_connected_components_are_merged_across_tasks(spark):
    edges = table(spark, [(n, n + 2) for n in range(60)], "a long, b long")
    assert values(find_connected_components(edges, links_per_task=16)) == [
        (n, n % 2) for n in range(62)
    ]


def test_edge_case_rows(odd_docs):
    rows = group_near_duplicates(odd_docs).collect()
    assert len(rows) == 12 and all(
        row.kept and row.component_id == row.doc_id for row in rows
    )
    assert {row.doc_id: row.n_shingles for row in rows if row.n_shingles < 2} == {
        1001: 0,
        1002: 0,
        1003: 0,
        1004: 1,
    }
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        1001,
        1002,
        1003,
        1004,
        1005,
        1006,
        1008,
        1009,
        1010,
        1010,
        None,
    ]


def test_empty_table(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
