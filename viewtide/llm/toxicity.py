"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-Proximal (McMahan et al., KDD 2013): each feature has its own learning rate, and
its weight stays exactly zero until its accumulated gradient exceeds the L1 penalty. Shards of the
examples are first trained in parallel to select the few features with a nonzero weight in any shard.
The final weights come from refitting on all examples, restricted to those features; averaging the
shard models would dilute rare signals that only some shards saw. Features encode presence rather
than frequency, so an insult is not diluted by a long surrounding text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from viewtide.llm.tokens import hash_words, mix, sorted_unique
from viewtide.llm.workers import (
    prepare_workers,
    sanitize_text,
    iter_slices,
    with_derived_columns,
)
from viewtide.sources.scratch import stage

# Offsets of a feature's remaining words from its first word: a unigram, a bigram, and two skip-grams.
_NGRAM_PATTERNS = ((), (1,), (2,), (3,))
# Word pairs far outnumber unigrams, so they need more evidence to get a nonzero weight.
_PATTERN_VALUES = np.array([1.0, 0.25, 0.25, 0.25])
_HASH_BITS = 38
_FEATURE_BITS = _HASH_BITS + 2
_BIAS_FEATURE = -1
_PRIOR_TEXTS = 20
_SHARD_BYTES = 8 << 20
_FEATURE_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the sorted ``features`` with nonzero weight and their contributions to the log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples: int = 20_000,
    max_weights: int = 1 << 20,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the full ``text`` of up to ``max_examples`` documents, sampled by id hash.

    Null labels and ids are ignored. Duplicate ids count once, using the highest label and the last text
    in sort order. With no training examples, every score is 0. The model is broadcast, so selecting more
    than ``max_weights`` features raises an error; increase ``ftrl.l1`` if that happens.
    """
    prepare_workers(docs.sparkSession)
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", sanitize_text("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = stage(
        labelled_docs.groupBy(xxhash64("doc_id").alias("draw"), "toxic").agg(
            F.max("text").alias("text")
        )
    )
    n_shards = math.ceil(
        (examples.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) / _SHARD_BYTES
    )
    if not n_shards:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)

    features = _select_features(examples, n_shards, ftrl, max_weights)
    broadcast_features = docs.sparkSession.sparkContext.broadcast(features)

    def encode_texts(texts: pa.Array) -> list:
        return [_to_feature_indices(broadcast_features.value, _extract_features(texts))]

    encoded = with_derived_columns(
        examples, col("text"), encode_texts, "numbers array<long>"
    ).drop("text")
    training_set = encoded.toArrow().sort_by("draw")
    weights = _train_ftrl(
        features,
        list(training_set["numbers"].to_numpy()),
        training_set["toxic"].to_pylist(),
        ftrl,
    )
    nonzero_indices = np.flatnonzero(weights[1:]) + 1
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic.

    Returns one row per input row. A text that is null or has no words has no features and is scored on the bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_derived_columns(
        docs,
        sanitize_text("text"),
        lambda texts: [_score(texts, broadcast_model.value)],
        "score double",
    )


def _select_features(
    examples: DataFrame, n_shards: int, ftrl: FtrlConfig, max_features: int
) -> np.ndarray:
    """Return the bias feature followed by the sorted features that have a nonzero weight in any shard."""

    def select_shard_features(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features_per_text = list(_extract_features(shard["text"]))
        features = _find_shared_features(features_per_text)
        weights = _train_ftrl(
            features,
            _to_feature_indices(features, features_per_text),
            shard["toxic"].to_pylist(),
            ftrl,
        )
        return pa.table({"feature": features[1:][weights[1:] != 0]})

    selected = (
        examples.withColumn("shard", pmod("draw", lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(select_shard_features, "feature long")
        .distinct()
        .orderBy("feature")
        .limit(max_features + 1)
        .toArrow()
    )
    if len(selected) > max_features:
        raise ValueError(f"more than {max_features} features earn a weight")
    return np.append(_BIAS_FEATURE, selected["feature"].to_numpy())


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the text index and feature id of every occurrence."""
    words = hash_words(texts.to_pylist())
    text_indices = words.owners
    first_word_hashes = mix(words.values)
    for pattern_index, pattern in enumerate(_NGRAM_PATTERNS):
        max_offset = max(pattern, default=0)
        n_positions = max(len(text_indices) - max_offset, 0)
        hashes = first_word_hashes[:n_positions]
        for offset in pattern:
            hashes = mix(hashes + words.values[offset : offset + n_positions])
        in_same_text = text_indices[:n_positions] == text_indices[max_offset:]
        yield text_indices[:n_positions][in_same_text], (
            hashes[in_same_text] >> (64 - _HASH_BITS)
        ).view(np.int64) | (pattern_index << _HASH_BITS)


def _extract_features(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield the distinct features of each text."""
    for batch in iter_slices(texts):
        pairs = sorted_unique(
            np.concatenate(
                [
                    text_indices << _FEATURE_BITS | feature_ids
                    for text_indices, feature_ids in _iter_feature_occurrences(batch)
                ]
            )
        )
        ends = np.searchsorted(pairs >> _FEATURE_BITS, np.arange(1, len(batch)))
        yield from np.split(pairs & ((1 << _FEATURE_BITS) - 1), ends)


def _find_shared_features(features_per_text: list[np.ndarray]) -> np.ndarray:
    """Return the bias feature followed by the features that occur in at least two texts."""
    feature_ids = np.concatenate(features_per_text)
    feature_ids.sort()
    return np.append(
        _BIAS_FEATURE,
        sorted_unique(feature_ids[1:][feature_ids[1:] == feature_ids[:-1]]),
    )


def _to_feature_indices(
    features: np.ndarray, features_per_text: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Map each text's features to indices into ``features``, prepending the bias and dropping unknown features."""

    def lookup_indices(text_features: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(features, text_features, "right") - 1
        return np.append(0, indices[features[indices] == text_features])

    return list(map(lookup_indices, features_per_text))


def _compute_log_count_ratios(
    rows: list[np.ndarray], labels: list[bool], n_features: int
) -> np.ndarray:
    """Return each feature's absolute naive Bayes log-count ratio, used to scale it (Wang and Manning, ACL 2012)."""
    prior = (
        _PRIOR_TEXTS
        * (np.bincount(labels, minlength=2)[:, None] + 1)
        / (len(labels) + 2)
    )
    counts = np.zeros((2, n_features))
    for indices, label in zip(rows, labels):
        counts[int(label), indices] += 1
    clean_log_counts, toxic_log_counts = np.log1p(counts / prior)
    return np.abs(toxic_log_counts - clean_log_counts)


def _train_ftrl(
    features: np.ndarray, rows: list[np.ndarray], labels: list[bool], ftrl: FtrlConfig
) -> np.ndarray:
    """Train on ``rows`` encoded by ``_to_feature_indices`` and return each feature's contribution to the log-odds."""
    feature_values = np.append(
        1.0,
        _PATTERN_VALUES[features[1:] >> _HASH_BITS]
        * _compute_log_count_ratios(rows, labels, len(features))[1:],
    )
    l1_penalties = np.where(features == _BIAS_FEATURE, 0.0, ftrl.l1)
    linear_terms, squared_grads = np.zeros((2, len(features)))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = (
            np.clip(
                linear_terms[indices], -l1_penalties[indices], l1_penalties[indices]
            )
            - linear_terms[indices]
        )
        return soft_thresholded / (
            (ftrl.beta + np.sqrt(squared_grads[indices])) / ftrl.alpha + ftrl.l2
        )

    for indices, label in list(zip(rows, labels)) * ftrl.epochs:
        weights = compute_weights(indices)
        example_values = feature_values[indices]
        old_squared_grads = squared_grads[indices]
        gradient = (_sigmoid(weights @ example_values) - label) * example_values
        squared_grads[indices] = new_squared_grads = old_squared_grads + gradient**2
        linear_terms[indices] += (
            gradient
            - (np.sqrt(new_squared_grads) - np.sqrt(old_squared_grads))
            / ftrl.alpha
            * weights
        )

    return compute_weights(slice(None)) * feature_values


def _score(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    # Very few features have a weight, so prefilter on the low hash bits to skip most binary searches.
    feature_filter = np.zeros(_FEATURE_FILTER_SIZE, bool)
    feature_filter[model.features % _FEATURE_FILTER_SIZE] = True
    log_odds = np.full(len(texts), model.bias)
    for text_indices, feature_ids in _iter_feature_occurrences(texts):
        candidates = np.flatnonzero(
            feature_filter[feature_ids & (_FEATURE_FILTER_SIZE - 1)]
        )
        feature_indices = (
            np.searchsorted(model.features, feature_ids[candidates], "right") - 1
        )
        matches = sorted_unique(
            (text_indices[candidates] << 32 | feature_indices)[
                model.features[feature_indices] == feature_ids[candidates]
            ]
        )
        log_odds += np.bincount(
            matches >> 32, model.weights[matches & 0xFFFFFFFF], len(texts)
        )
    return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
