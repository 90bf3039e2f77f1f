"""Tests for masked pseudo-likelihood scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    VOCABULARIES,
    collect_by_id,
    make_edge_case_rows,
    prose,
    table,
)
from tests.rows import values
from viewtide.llm import likelihood, queries
from viewtide.llm.likelihood import (
    fit_masked_model,
    build_network,
    score_likelihood,
    fit_and_score_likelihood,
)
from viewtide.llm.row_updates import iter_row_updates, merge_updates
from viewtide.llm.token_tree import TokenTree
from viewtide.llm.tokens import hash_words
from viewtide.llm.vocabulary import NUM_SHARED_SYMBOLS
from viewtide.llm.window_network import (
    CONTEXT_RADIUS,
    ParameterTable,
    TreePaths,
    WindowNetwork,
)
from viewtide.llm.workers import prepare_workers

WORDS = VOCABULARIES["aa"][:24]


def _generate_markov_words(seed: int, n_words: int = 300) -> list[str]:
    """Generate a Markov chain in which each word is followed by one of the next two entries in WORDS."""
    indices = np.cumsum(np.random.default_rng(seed).integers(1, 3, n_words))
    return [WORDS[index % len(WORDS)] for index in indices]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        table(spark, [(n, " ".join(_generate_markov_words(n))) for n in range(400)])
    )


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = _generate_markov_words(1000)
    texts = [
        words,
        random.Random(1).sample(words, len(words)),
        words * 3,
        ["unheard"] * 300,
    ]
    scored = collect_by_id(
        score_likelihood(
            table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)]), model
        )
    )
    # Each word has two equally likely successors, so a unidirectional model could not get below perplexity 2.
    assert scored[0].pseudo_perplexity < 2
    assert len(WORDS) < scored[1].pseudo_perplexity < scored[3].pseudo_perplexity
    assert scored[2].n_tokens == 900
    assert scored[2].log_likelihood == pytest.approx(
        3 * scored[0].log_likelihood, rel=0.25
    )


@pytest.mark.parametrize("settings", [{}, {"head_size": 100}])
def test_word_order_affects_perplexity_of_rare_words_in_large_vocabulary(
    spark, settings
):
    def build_text(phrase_ids) -> str:
        return " ".join(f"a{n} b{n} c{n}" for n in phrase_ids)

    # Synthetic corpus of 6,000 distinct words in fixed phrases. The second half of the vocabulary is less frequent.
    rng = np.random.default_rng(0)
    corpus = rng.permutation(
        np.repeat(np.arange(2000), [120] * 1000 + [100] * 1000)
    ).reshape(-1, 100)
    large_model = fit_masked_model(
        table(spark, list(enumerate(map(build_text, corpus)))), **settings
    )
    ordered = build_text(range(1500, 2000)).split()
    shuffled = random.Random(1).sample(ordered, len(ordered))
    scored = collect_by_id(
        score_likelihood(
            table(spark, [(0, " ".join(ordered)), (1, " ".join(shuffled))]), large_model
        )
    )
    assert 3 * scored[0].pseudo_perplexity < scored[1].pseudo_perplexity


@pytest.mark.parametrize("n_rare", [1, 300_000])
def test_probabilities_sum_to_one_within_each_class(n_rare):
    counts = np.array([900, 40, 7, 2, 1])
    sizes = np.array([3, 50, 1001, n_rare, 77])
    tree = TokenTree(counts, sizes)
    classes, paths = tree.paths(np.arange(tree.unseen + 1))
    network = WindowNetwork.untrained(2, tree.class_priors, tree.unseen + 1)
    windows = [np.full(len(classes) + 2 * CONTEXT_RADIUS, symbol) for symbol in (0, 1)]
    within_class = [
        network.log_probabilities(window, classes, paths)
        - network.log_probabilities(window, classes)
        for window in windows
    ]
    for log_probs in within_class:
        assert np.bincount(classes, np.exp(log_probs))[
            np.unique(classes)
        ] == pytest.approx(1, abs=1e-4)
    assert np.mean(within_class[0] != within_class[1]) > 0.9

    mass = np.append(np.repeat(counts, sizes), 0.5)
    losses = np.logaddexp(0, np.where(paths.upper, -paths.odds, paths.odds)).sum(axis=0)
    prior_log_probs = -np.bincount(paths.positions, losses, len(classes))
    assert np.allclose(
        prior_log_probs, np.log(mass / np.bincount(classes, mass)[classes]), atol=1e-4
    )


def test_hash_prefix_collision_does_not_merge_word_counts(spark):
    # Pick two synthetic words whose hashes share at least the first 22 bits.
    words = [f"w{n}" for n in range(20_000)]
    hashes = hash_words(words).values
    order = np.argsort(hashes)
    collision_idx = np.flatnonzero(np.diff(hashes[order] >> 42) == 0)[0]
    common_word = words[order[collision_idx]]
    rare_word = words[order[collision_idx + 1]]
    fitted_model = fit_masked_model(
        table(spark, list(enumerate([common_word] * 1000 + [rare_word]))), head_size=1
    )
    scored = collect_by_id(
        score_likelihood(table(spark, [(0, common_word), (1, rare_word)]), fitted_model)
    )
    assert scored[0].log_likelihood - scored[1].log_likelihood > math.log(100)


def _tokens(text: str | None) -> list[int]:
    return hash_words([text or ""], with_symbols=True).values.view(np.int64).tolist()


def _reference_log_likelihood(
    text: str | None, fitted_model, token_counts: Counter
) -> float:
    head = set(fitted_model.vocabulary.alphabet.head)
    tree = fitted_model.vocabulary.alphabet.tree

    def to_symbol(token: int) -> tuple[bool, int]:
        return (False, token) if token in head else (True, token % NUM_SHARED_SYMBOLS)

    symbol_counts = Counter()
    for token, n in token_counts.items():
        symbol_counts[to_symbol(token)] += n
    ranks = {
        symbol: rank
        for rank, symbol in enumerate(
            sorted(symbol_counts, key=lambda symbol: (-symbol_counts[symbol], symbol))
        )
    }
    tokens = _tokens(text)
    network = build_network(tree, fitted_model.state)
    total = 0.0
    padded = np.array(
        [-1] * CONTEXT_RADIUS
        + [ranks.get(to_symbol(token), len(ranks)) for token in tokens]
        + [-1] * CONTEXT_RADIUS
    )
    for i, token in enumerate(tokens):
        window = padded[i : i + 2 * CONTEXT_RADIUS + 1]
        total += float(
            network.log_probabilities(
                window + 1, *tree.paths(window[CONTEXT_RADIUS:-CONTEXT_RADIUS])
            )[0]
        )
        total += math.log(
            token_counts.get(token, 0.5) / symbol_counts.get(to_symbol(token), 0.5)
        )
    return total


def test_counts_are_exact_and_scores_match_per_token_reference(
    spark, odd_docs, without_broadcasts
):
    fitted_model = fit_masked_model(odd_docs, head_size=10)
    token_counts = Counter(
        token for row in make_edge_case_rows() for token in _tokens(row[1])
    )
    assert dict(values(fitted_model.vocabulary.table)) == token_counts
    assert 0 < len(fitted_model.vocabulary.alphabet.head) <= 10

    texts = {
        1: f"{prose(1)} {prose(1, lang='ee')}",
        2: None,
        3: "",
        4: prose(4, 2500),
        5: "12 34 !? 😀",
        6: "kata",
    }
    scored = score_likelihood(
        table(spark, [*texts.items()] + [(1, texts[1])] * 50), fitted_model
    ).collect()
    expected = {
        n: _reference_log_likelihood(text, fitted_model, token_counts)
        for n, text in texts.items()
    }
    assert len(scored) == 56
    assert [row.log_likelihood for row in scored] == pytest.approx(
        [expected[row.doc_id] for row in scored], rel=1e-5
    )


def _compute_perplexity(docs) -> float:
    return math.exp(
        fit_and_score_likelihood(docs)
        .selectExpr("-sum(log_likelihood) / sum(n_tokens)")
        .first()[0]
    )


def test_perplexity_is_insensitive_to_partitioning(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    assert _compute_perplexity(docs.repartition(32)) == pytest.approx(
        _compute_perplexity(docs.coalesce(1)), rel=0.05
    )


def test_data_parallel_training_is_comparable_to_single_replica(spark, monkeypatch):
    docs = table(
        spark, [(n, " ".join(_generate_markov_words(n))) for n in range(1600)]
    ).repartition(32)
    baseline_perplexity = _compute_perplexity(docs)
    # At this task size, the last round is split across seven model replicas.
    monkeypatch.setattr(likelihood, "_FEWEST_TASK_TOKENS", 1 << 16)
    assert _compute_perplexity(docs) == pytest.approx(baseline_perplexity, rel=0.15)


def test_merged_row_update_is_weighted_mean_of_replicas_that_updated_it(spark):
    def make_parameters(
        row_updates: dict[int, tuple[float, float]],
    ) -> list[ParameterTable]:
        params = ParameterTable(
            np.zeros((5000, 2), np.float32), np.ones(5000, np.float32)
        )
        for row, (delta, squared_grads) in row_updates.items():
            params.weights[row], params.squares[row] = delta, 1 + squared_grads
        return [params]

    replicas = [make_parameters({7: (1, 1)}) for _ in range(69)] + [
        make_parameters({7: (5, 23), 4999: (-2, 1)})
    ]
    batches = [
        batch
        for n, replica in enumerate(replicas)
        for batch in iter_row_updates(n, make_parameters({}), replica)
    ]
    assert len(batches) == 71
    prepare_workers(spark)
    merge_updates(
        spark.createDataFrame(pa.Table.from_batches(batches)),
        len(replicas),
        merged := make_parameters({}),
    )
    for actual, expected in zip(
        merged[0], make_parameters({7: (2, 92), 4999: (-2, 1)})[0]
    ):
        assert np.allclose(actual, expected, atol=0.01)


def test_network_uses_bidirectional_context_and_ignores_masked_token():
    network = WindowNetwork.untrained(10, np.full(4, 0.25))
    window = np.arange(2 * CONTEXT_RADIUS + 1)
    target = np.array([1])
    baseline = network.log_probabilities(window, target)
    differs = [
        network.log_probabilities(np.where(window == i, 9, window), target) != baseline
        for i in window
    ]
    assert np.concatenate(differs).tolist() == (window != CONTEXT_RADIUS).tolist()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = WindowNetwork.untrained(10, np.full(4, 0.25))
    symbols = rng.integers(0, 10, 20 + 2 * CONTEXT_RADIUS)
    targets = rng.integers(-1, 4, 20)
    gradient = network.gradient(symbols, targets)
    for i in range(0, len(gradient), 13):
        perturbation = 1e-4 * (np.arange(len(network.state)) == i)
        plus, minus = (
            WindowNetwork(10, 4, network.state + sign * perturbation)
            for sign in (1, -1)
        )
        numerical_grad = (
            minus.log_probabilities(symbols, targets)
            - plus.log_probabilities(symbols, targets)
        ).sum() / 2e-4
        assert gradient[i] == pytest.approx(numerical_grad, abs=0.02)


def test_hierarchical_softmax_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    state = 3 * WindowNetwork.untrained(10, np.full(4, 0.25), 6).state
    nodes = rng.integers(0, 6, (5, 6))
    log_odds = np.where(
        nodes > 0, rng.random(nodes.shape, np.float32), np.float32(-np.inf)
    )
    paths = TreePaths(
        rng.permutation(8)[:6],
        nodes,
        (nodes > 0) & (rng.random(nodes.shape) < 0.5),
        log_odds,
    )
    batch = rng.integers(0, 10, 8 + 2 * CONTEXT_RADIUS), rng.integers(0, 4, 8), paths
    gradient = WindowNetwork(10, 4, state, 6).gradient(*batch)
    for i in range(0, len(gradient), 7):
        perturbation = 2e-4 * (np.arange(len(state)) == i)
        plus, minus = (
            WindowNetwork(10, 4, state + sign * perturbation, 6).log_probabilities(
                *batch
            )
            for sign in (1, -1)
        )
        assert gradient[i] == pytest.approx((minus - plus).sum() / 4e-4, abs=0.02)


def test_edge_case_rows(odd_docs):
    rows = score_likelihood(odd_docs, fit_masked_model(odd_docs)).drop("text").collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if row.doc_id in (1001, 1002, 1003):
            assert (row.n_tokens, row.log_likelihood, row.pseudo_perplexity) == (
                0,
                0,
                None,
            )
        else:
            assert -math.inf < row.log_likelihood < 0
    assert max(row.n_tokens for row in rows) == 80_000
    assert {
        rows[0][name]
        for name in set(CONFLICTING_COLUMNS) - {"n_tokens", "log_likelihood"}
    } == {"extra"}


def test_empty_table(no_docs, odd_docs):
    untrained_model = fit_masked_model(no_docs)
    assert score_likelihood(no_docs, untrained_model).collect() == []
    assert all(
        map(
            math.isfinite,
            values(score_likelihood(odd_docs, untrained_model), "log_likelihood"),
        )
    )
