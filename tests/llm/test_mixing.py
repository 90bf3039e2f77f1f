"""Tests for mixing sources to target weights."""

import json
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, length, lit, xxhash64

from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.rows import values
from viewtide.llm.bpe import Tokenizer
from viewtide.llm.mixing import Level, Recipe, allocate_budgets, mix_sources
from viewtide.llm.recipes import read_recipe
from viewtide.llm.token_estimates import estimate_token_count


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    available = {
        "ax": 10,
        "ay": 1000,
        "az": 1000,
        "bx": 20,
        "by": 30,
        "cx": 1000,
        "cw": 1000,
        "dx": 1000,
    }
    leaves = table(
        spark,
        [(list(path), n) for path, n in available.items()],
        "path array<string>, available long",
    )
    levels = [Level("domain", {"d": 0}), Level("source", {"z": 3, "w": 0})]
    budgets = allocate_budgets(leaves, Recipe(levels, budget=900, max_epochs=2))
    # b can supply only 100 of its 300 tokens, so a and c get 400 each. Within a, y and z cover the shortfall of x.
    assert {"".join(row.path): row.budget for row in budgets.collect()} == {
        "ax": 20,
        "ay": 95,
        "az": 285,
        "bx": 40,
        "by": 60,
        "cx": 400,
        "cw": 0,
        "dx": 0,
    }


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(
    spark, without_broadcasts
):
    docs = table(
        spark,
        [(n, prose(n, 9), "aa", "large" if n >= 40 else "small") for n in range(400)],
    )

    def sample_mixture(df, budget, seed):
        return values(
            mix_sources(df, Recipe([Level("source")], budget, 4, seed)),
            "source",
            "epoch",
            "doc_id",
        )

    sampled = sample_mixture(docs, 2000, seed=1)
    assert len(set(sampled)) == len(sampled)
    epoch_counts = Counter(row[:2] for row in sampled)
    assert epoch_counts == {
        ("large", 0): 100,
        ("small", 0): 40,
        ("small", 1): 40,
        ("small", 2): 20,
    }
    assert set(sampled) < set(sample_mixture(docs.repartition(5), 2200, seed=1))
    assert sampled != sample_mixture(docs, 2000, seed=2)


def _reference_budgets(
    capacities: dict[tuple, int], weights: list[dict], budget: float, depth: int = 0
) -> dict:
    """Recursively split a budget by weight, capping children at their capacity and reallocating the remainder."""
    if depth == len(weights):
        return dict.fromkeys(capacities, round(budget))
    children, budgets = defaultdict(Counter), {}
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    while children:
        budget_per_weight = budget / sum(
            weights[depth].get(name, 1) for name in children
        )
        shares = {
            name: budget_per_weight * weights[depth].get(name, 1) for name in children
        }
        capped = {
            name: subtree.total()
            for name, subtree in children.items()
            if subtree.total() < shares[name]
        }
        for name, share in (capped or shares).items():
            budgets |= _reference_budgets(children.pop(name), weights, share, depth + 1)
            budget -= share
    return budgets


def test_recipe_file_selection_matches_reference_implementation(spark, tmp_path):
    weights = [{"print": 2}, {"aa": 5}]
    domains = {
        "column": "source",
        "groups": {"print": ["s0"]},
        "other": "web",
        "weights": weights[0],
    }
    languages = {"column": "lang", "weights": weights[1]}
    recipe = {
        "levels": [domains, languages],
        "budget": 4001,
        "max_epochs": 3,
        "seed": 5,
    }
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    docs = table(
        spark,
        [
            (n, prose(n, 1 + n % 23), "ee" if n % 7 else "aa", f"s{n % 4}")
            for n in range(400)
        ],
    )

    sort_keys_col = array(
        *(
            xxhash64(lit(5), lit(n).cast("long"), xxhash64("doc_id", "text"))
            for n in range(3)
        )
    )
    leaves, expected = defaultdict(list), []
    for doc_id, text, lang, source, sort_keys in docs.select(
        "*", sort_keys_col
    ).collect():
        candidates = [
            (epoch, sort_key, doc_id, len(text.split()) + 1)
            for epoch, sort_key in enumerate(sort_keys)
        ]
        leaves["print" if source == "s0" else "web", lang] += candidates
    capacities = {
        path: sum(candidate[-1] for candidate in candidates)
        for path, candidates in leaves.items()
    }
    for path, remaining in _reference_budgets(capacities, weights, 4001).items():
        for epoch, _, doc_id, n_tokens in sorted(leaves[path]):
            expected += [(doc_id, epoch)] * (n_tokens / 2 <= remaining)
            remaining -= n_tokens
    mixed_df = mix_sources(docs, read_recipe(spark, str(tmp_path / "recipe.json")))
    assert values(mixed_df, "doc_id", "epoch") == sorted(expected)


def test_token_estimates_approximate_actual_counts_across_languages(spark):
    tokenizer = Tokenizer.load(spark)
    texts = [prose(1, 600, lang) for lang in ("aa", "ee", "oo")] + ["東京 😀" * 50, ""]
    docs = table(spark, list(enumerate(texts)))
    estimates = [
        n
        for _, n in values(
            docs.select("doc_id", estimate_token_count("text", tokenizer.ranks))
        )
    ]
    actual_counts = [
        len(ids) // 4 for ids in tokenizer.encode(pa.array(texts)).to_pylist()
    ]
    assert estimates == pytest.approx(actual_counts, rel=0.1)


def test_edge_case_rows(odd_docs):
    levels = [Level("lang"), Level("source")]
    two_epochs_df = mix_sources(odd_docs, Recipe(levels, budget=10**9))
    assert Counter(values(two_epochs_df, "doc_id")) == Counter(
        row[0] for row in 2 * make_edge_case_rows()
    )
    assert values(
        two_epochs_df.filter("doc_id = 1001"), "n_tokens", "epoch", "path"
    ) == [(1, 0, "extra"), (1, 1, "extra")]
    unannotated_df = mix_sources(
        odd_docs, Recipe(levels, budget=0), tokens=length("text"), annotate=False
    )
    assert unannotated_df.columns == odd_docs.columns and unannotated_df.isEmpty()


def test_empty_table(no_docs):
    assert mix_sources(no_docs, Recipe([Level("source")])).collect() == []
