"""Tests for toxicity scoring. Synthetic nonsense words stand in for toxic terms."""

import math

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, make_edge_case_rows, prose, table
from tests.rows import values
from viewtide.llm import queries, toxicity
from viewtide.llm.toxicity import fit_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model across several shards on one toxic unigram and one toxic skip-gram with a one-word gap."""
    suffixes = ["grumph", "zib {} zob", "zob {} zib", "zib", "zob", "{}"]
    docs = [
        (n, f"{prose(n, 30)} {suffixes[n % 6].format(prose(-n, 1, 'ee'))}")
        for n in range(1200)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_SHARD_BYTES", 100_000)
        return fit_toxicity_model(
            table(spark, docs),
            table(spark, [(n, int(n % 6 < 2)) for n in range(1200)], LABELS_SCHEMA),
        )


def test_held_out_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    n_correct = sum(row.predicted == row.toxic for row in rows)
    assert n_correct >= 0.9 * len(rows)
    assert n_correct > sum(row.toxic == 0 for row in rows)


def test_detects_unigrams_and_skip_grams_at_any_position(spark, model):
    texts = [
        f"{prose(1, 60_000, 'oo')} GRUMPH!",
        "zib unheard zob",
        "zob unheard zib",
        prose(5000),
        "zib",
        "x zob",
    ]
    scored = collect_by_id(
        score_toxicity(table(spark, list(enumerate(texts))), model).drop("text")
    )
    assert [scored[n].score >= 0.5 for n in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_learns_features_that_are_rare_in_each_shard(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SHARD_BYTES", 100_000)
    toxic_words = [f"grumph{n}" for n in range(10)]
    docs = [
        (n, f"{prose(n, 30)} {toxic_words[n % 10] * (n < 200)}") for n in range(2400)
    ]
    fitted_model = fit_toxicity_model(
        table(spark, docs),
        table(spark, [(n, int(n < 200)) for n in range(2400)], LABELS_SCHEMA),
    )
    held_out_docs = [
        (n, f"{prose(5000 + n, 30)} {word}")
        for n, word in enumerate(toxic_words + [""] * 10)
    ]
    assert values(
        score_toxicity(table(spark, held_out_docs), fitted_model).filter(
            "score >= 0.5"
        ),
        "doc_id",
    ) == list(range(10))


def test_model_weights_are_sparse(model):
    assert 2 <= len(model.features) < 100


def test_edge_case_rows(spark, odd_docs, model):
    labels = table(
        spark,
        [
            (1001, 1),
            (1002, 0),
            (1005, None),
            (None, 1),
            (1009, 0),
            (1009, 1),
            (1010, 0),
        ],
        LABELS_SCHEMA,
    )
    assert all(
        0 <= score <= 1
        for score in values(
            score_toxicity(odd_docs, fit_toxicity_model(odd_docs, labels)), "score"
        )
    )
    scores = values(score_toxicity(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows())
    assert dict(scores)[1001] == dict(scores)[1002] == dict(scores)[1003] < 0.5


def test_empty_tables(spark, no_docs, odd_docs, model):
    assert score_toxicity(no_docs, model).collect() == []
    assert set(
        values(
            score_toxicity(
                odd_docs, fit_toxicity_model(no_docs, table(spark, [], LABELS_SCHEMA))
            ),
            "score",
        )
    ) == {0.0}


def test_weights_match_scalar_ftrl_reference():
    rng = np.random.default_rng(0)
    config = toxicity.FtrlConfig(alpha=0.5, l1=3.0, l2=0.1, epochs=2)
    rows = [np.append(0, 1 + np.flatnonzero(rng.random(12) < 0.3)) for _ in range(200)]
    labels = [1 in row or 2 in row for row in rows]
    scales = [1.0, *toxicity._compute_log_count_ratios(rows, labels, 13)[1:]]
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i: int) -> float:
        l1 = config.l1 if i else 0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0 if abs(z[i]) <= l1 else (math.copysign(l1, z[i]) - z[i]) / denominator
        )

    for row, label in list(zip(rows, labels)) * config.epochs:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * scales[i] for i in row))) - label
        )
        for i in row:
            gradient = error * scales[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    actual_weights = toxicity._train_ftrl(np.arange(-1, 12), rows, labels, config)
    assert actual_weights == pytest.approx(
        [compute_weight(i) * scales[i] for i in range(13)]
    )
    assert min(actual_weights[1:3]) > 3 and 0 in actual_weights
