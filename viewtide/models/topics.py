"""Latent Dirichlet allocation for large corpora of short documents, each given as the ids of its distinct ``words``.

This fits the same model as Spark ML's online optimizer and reproduces its results for the same seed and partitioning.
That optimizer infers one document at a time, which is mostly overhead for a dozen words. Here each task vectorizes
inference over thousands of documents. The driver holds only the topic matrix: one value per word and topic.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    monotonically_increasing_id,
    spark_partition_id,
)

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smooth priors keep short documents from getting stuck in their initial topic.
_DOC_TOPIC_PRIOR = _WORD_PRIOR = 0.5
# With a learning decay near zero, each pass almost entirely replaces the previous topics.
_DECAY = 0.01
_TOLERANCE = 1e-3
# A fitted Spark ML model always initializes inference from this seed, regardless of the training seed.
_INFERENCE_SEED = 1421925485
_BLOCK_VALUES = 1 << 19
_BATCHES_PER_CHUNK = 16
# exp(digamma(y + 1/2)) / y as a polynomial in 1 / y^2, highest power first.
_EXP_DIGAMMA_COEFFICIENTS = (
    2709398569 / 367873228800,
    -5509121 / 1393459200,
    10313 / 2903040,
    -37 / 5760,
    1 / 24,
    1,
)


def fit_topics(
    documents: DataFrame, n_words: int, n_topics: int, passes: int, seed: int
) -> np.ndarray:
    """Fit the weight of each word (row) in each topic (column) using variational Bayes.

    Each pass samples every document once on average, with replacement, as Spark ML does at a subsampling rate of 1.
    """
    spark = documents.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    topics = (
        _sample_initial_parameters(spark, rng.nextLong(), n_topics * n_words)
        .reshape(n_topics, n_words)
        .T
    )
    cached_df = documents.select(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("document"),
        "words",
    ).persist()
    try:
        n_partitions, iteration = cached_df.rdd.getNumPartitions(), 0
        for _ in range(passes):
            sampled_df = cached_df.sample(True, 1.0, rng.nextLong())
            if sampled_df.isEmpty():
                continue
            iteration += 1
            counts = _compute_expected_counts(
                sampled_df,
                topics,
                _sample_initial_parameters(
                    spark, rng.nextLong(), n_topics, n_partitions
                ),
            )
            if counts.any():
                learning_rate = (1 + iteration) ** -_DECAY
                topics = (1 - learning_rate) * topics + learning_rate * (
                    counts + _WORD_PRIOR
                )
    finally:
        cached_df.unpersist()
    return topics


def with_topic_mix(documents: DataFrame, topics: np.ndarray) -> DataFrame:
    """Add each document's topic distribution as ``mix``. A document without words gets a uniform distribution."""
    spark = documents.sparkSession
    n_topics = topics.shape[1]
    shared = spark.sparkContext.broadcast(_compute_word_probabilities(topics))
    (initial_params,) = _sample_initial_parameters(spark, _INFERENCE_SEED, n_topics)

    @arrow_udf("array<double>")
    def infer_topic_mix(words: pa.Array) -> pa.Array:
        mix = np.empty((len(words), n_topics))
        for doc_indices, word_ids in _iter_padded_blocks(words, *shared.value.shape):
            mix[doc_indices] = _infer_dirichlet_parameters(
                shared.value[word_ids], initial_params
            )
        mix /= mix.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(np.arange(len(mix) + 1) * n_topics, mix.ravel())

    return documents.withColumn("mix", infer_topic_mix("words"))


def _sample_initial_parameters(
    spark: SparkSession, seed: int, size: int, n_rows: int = 1
) -> np.ndarray:
    """Sample rows of gamma-distributed values near 1, using consecutive seeds and the same generator as Spark ML."""
    jvm, rows = spark._jvm, []
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    breeze = jvm.breeze.stats.distributions
    gamma, rand_basis = breeze.Gamma, breeze.RandBasis
    # Pass the seed as two 32-bit halves. Py4J would send a small seed as an int, which produces a different
    # sequence than a long of the same value.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for row_seed in range(seed, seed + n_rows):
        seed_halves[0], seed_halves[1] = (
            np.array([row_seed % 2**64], ">u8").view(">i4").tolist()
        )
        rows.append(
            gamma(100.0, 0.01, rand_basis(mersenne_twister(seed_halves)))
            .sample(size)
            .mkString(" ")
            .split()
        )
    return np.array(rows, dtype=float)


def _compute_expected_counts(
    sampled_df: DataFrame, topics: np.ndarray, initial_params: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each word in each topic. ``initial_params`` has one row per partition (``part``)."""
    topic_cols = [f"topic_{topic_id}" for topic_id in range(topics.shape[1])]
    schema = ", ".join(["word long", *(f"{column} double" for column in topic_cols)])
    shared = sampled_df.sparkSession.sparkContext.broadcast(
        (_compute_word_probabilities(topics), initial_params)
    )
    try:
        partition_counts = sampled_df.mapInArrow(
            partial(_compute_partition_counts, shared, ["word", *topic_cols]), schema
        )
        word_ids, *sums = (
            partition_counts.groupBy("word").sum(*topic_cols).toArrow().columns
        )
    finally:
        shared.destroy()
    counts = np.zeros_like(topics)
    counts[word_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return counts


def _compute_partition_counts(
    shared: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the expected counts for one partition. A document sampled several times is inferred only once."""
    word_probs, initial_params = shared.value
    counts = np.zeros(word_probs.T.shape)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        _, first_indices, sample_counts = np.unique(
            table["document"].to_numpy(), return_index=True, return_counts=True
        )
        partition_ids = table["part"].to_numpy()[first_indices]
        for doc_indices, word_ids in _iter_padded_blocks(
            table["words"].combine_chunks().take(first_indices), *word_probs.shape
        ):
            doc_word_probs = word_probs[word_ids]
            topic_weights = _exp_digamma(
                _infer_dirichlet_parameters(
                    doc_word_probs, initial_params[partition_ids[doc_indices]]
                )
            )
            scale = sample_counts[doc_indices, None] / _compute_word_normalizers(
                doc_word_probs, topic_weights
            )
            for topic, topic_counts in enumerate(counts):
                topic_counts += np.bincount(
                    word_ids.ravel(),
                    (scale * topic_weights[:, topic, None]).ravel(),
                    len(word_probs),
                )
    counts *= word_probs.T
    observed_word_ids = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [observed_word_ids, *counts[:, observed_word_ids]], names=names
    )


def _compute_word_probabilities(topics: np.ndarray) -> np.ndarray:
    """Compute each word's geometric mean probability in each topic, with a trailing row of zeros for padding."""
    return np.pad(
        _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0)), ((0, 1), (0, 0))
    ).copy(order="C")


def _iter_padded_blocks(
    words: pa.Array, n_ids: int, n_topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of similar-length documents, as their indices and word ids padded with the last id."""
    lengths = pc.list_value_length(words).to_numpy()
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        width = max(1, int(lengths[remaining[0]]))
        doc_indices, remaining = np.split(
            remaining, [max(1, _BLOCK_VALUES // (width * n_topics))]
        )
        word_ids = np.full((len(doc_indices), width), n_ids - 1)
        word_ids[np.arange(width) < lengths[doc_indices, None]] = (
            words.take(doc_indices).flatten().to_numpy()
        )
        yield doc_indices, word_ids


def _infer_dirichlet_parameters(
    word_probs: np.ndarray, initial_params: np.ndarray
) -> np.ndarray:
    """Infer each document's Dirichlet parameters from ``word_probs``, indexed by document, word and topic.

    Each document keeps its first converged estimate, so the result does not depend on the other documents in its block.
    """
    result = np.empty((len(word_probs), word_probs.shape[2]))
    doc_indices = np.arange(len(word_probs))
    active = np.ones(len(word_probs), dtype=bool)
    estimate = np.broadcast_to(initial_params, result.shape)
    while len(doc_indices):
        previous = estimate
        topic_weights = _exp_digamma(estimate)
        estimate = (
            np.einsum(
                "dwt,dw->dt",
                word_probs,
                1 / _compute_word_normalizers(word_probs, topic_weights),
            )
            * topic_weights
            + _DOC_TOPIC_PRIOR
        )
        converged = active & (np.abs(estimate - previous).mean(axis=1) <= _TOLERANCE)
        result[doc_indices[converged]] = estimate[converged]
        active &= ~converged
        # Dropping documents copies the block, so defer it until at least 20% of them have converged.
        if np.count_nonzero(active) <= 0.8 * len(doc_indices):
            doc_indices = doc_indices[active]
            word_probs = word_probs[active]
            estimate = estimate[active]
            active = active[active]
    return result


def _compute_word_normalizers(
    word_probs: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Sum each word's probabilities, weighted by its document's ``topic_weights``. The result is never zero."""
    return np.einsum("dwt,dt->dw", word_probs, topic_weights) + 1e-100


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` from the asymptotic series at ``x + 8`` and eight recurrence steps, taken in pairs."""
    y, product = x + 7.5, x * (x + 7)
    inverse_square = 1 / (y * y)
    series = np.full_like(x, _EXP_DIGAMMA_COEFFICIENTS[0])
    correction = 1 / product
    for coefficient in _EXP_DIGAMMA_COEFFICIENTS[1:]:
        series *= inverse_square
        series += coefficient
    for increment in (6, 4, 2):
        product += increment
        correction += 1 / product
    correction *= -7 - 2 * x
    # Spark ML's digamma is low by this amount (at most 3e-9). Matching it lets each estimate converge on the same iteration.
    correction -= (1 / 60) / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    series *= y
    series *= np.exp(correction, out=correction)
    return series
