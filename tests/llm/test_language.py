"""Tests for language identification."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    make_edge_case_rows,
    prose,
    table,
)
from tests.rows import values
from viewtide.llm import language, queries
from viewtide.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(
            spark,
            [(n, prose(n, 400, lang), lang) for lang in SYLLABLES for n in range(5)],
        )
    )


def _find_best_language_subset(
    word_scores: np.ndarray, penalty: float
) -> dict[int, float]:
    """Fit mixture weights for every language subset with EM and return those with the best penalised likelihood."""
    fits = []
    for subset in (
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ):
        likelihoods = np.exp(word_scores[list(subset)])
        weights = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            weights *= (likelihoods / (weights @ likelihoods)).mean(axis=1)
        objective = np.log(weights @ likelihoods).sum() - penalty * np.log1p(
            word_scores.shape[1]
        ) * len(subset)
        fits.append((objective, dict(zip(subset, weights))))
    return max(fits, key=lambda fit: fit[0])[1]


def test_selected_languages_match_exhaustive_search():
    rng, doc_scores = np.random.default_rng(0), []
    for _ in range(40):
        word_langs = rng.choice(4, rng.integers(20, 200), p=rng.dirichlet([0.3] * 4))
        doc_scores.append(
            np.where(
                np.arange(4)[:, None] == word_langs,
                0,
                -rng.uniform(5, 10, (4, len(word_langs))),
            )
        )
    n_words = np.array([word_scores.shape[1] for word_scores in doc_scores])
    weights, _ = language._select_mixtures(
        np.hstack(doc_scores).astype(np.float32), n_words, penalty=3
    )
    for mixture, word_scores in zip(weights.T, doc_scores):
        assert {i: mixture[i] for i in np.flatnonzero(mixture)} == pytest.approx(
            _find_best_language_subset(word_scores, 3), abs=1e-3
        )
    assert {1, 2, 3} <= set((weights > 0).sum(axis=0))


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, [(1, prose(1), "zz"), (2, prose(1), "bb")])
    )
    assert values(
        identify_languages(table(spark, [(3, prose(3))]), tied_model),
        "lang_pred",
        "score",
    ) == [("bb", 0.5)]


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.language_mixtures(spark, sample_dir)
        .join(docs.drop("text"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_estimates_mixture_proportions_and_ignores_isolated_foreign_words(spark, model):
    texts = [
        f"{prose(7, 300, 'ee')} {prose(8, 700, 'oo')}",
        f"{prose(7, 500)} {prose(8, 1, 'ee')}",
        " ".join(prose(9, 200, lang) for lang in SYLLABLES),
    ]
    docs = table(spark, list(enumerate(texts)))
    predictions = collect_by_id(identify_languages(docs, model))
    assert predictions[0].lang_pred == "oo"
    assert dict(predictions[0].languages) == pytest.approx(
        {"oo": 0.7, "ee": 0.3}, abs=0.01
    )
    assert dict(predictions[1].languages) == {"aa": 1.0}
    assert dict(predictions[2].languages) == pytest.approx(
        dict.fromkeys(SYLLABLES, 1 / 3), abs=0.01
    )
    assert values(filter_by_language_score(docs, model), "doc_id") == [0, 1]


def test_edge_case_rows(odd_docs, model):
    assert fit_language_model(odd_docs).languages == ("aa",)
    rows = identify_languages(odd_docs, model).drop("text").collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {
        (row.doc_id, row.lang_pred, row.score) for row in rows if row.lang_pred != "aa"
    } == {(doc_id, "und", 0.0) for doc_id in (1001, 1002, 1003, 1004)}
    filtered_df = filter_by_language_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert values(filtered_df, "score") == ["extra"] * 8


def test_empty_tables(no_docs, odd_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    assert set(
        values(identify_languages(odd_docs, fit_language_model(no_docs)), "lang_pred")
    ) == {"und"}
