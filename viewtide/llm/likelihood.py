"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020).

A small network predicts a masked token from the context on both sides. A document's score is the
sum of these log-probabilities over all its tokens. The prediction uses a hierarchical softmax
(Mikolov et al., ICASSP 2011): the network predicts a class, which is either a frequent symbol or a band
of rarer ones, and then the symbol within it through a series of binary decisions. Each decision depends on
both the context window and the corpus counts. Rare tokens that share a symbol split its probability
in proportion to their exact counts, which are joined from a lookup table.

Texts are tokenised once and never shuffled. Every token is counted and used for training, in rounds that
grow eightfold: tasks train replicas of the network in parallel, and their updates are merged by row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from viewtide.llm.columns import get_struct_fields, fingerprint
from viewtide.llm.row_updates import UPDATES_SCHEMA, iter_row_updates, merge_updates
from viewtide.llm.token_tree import NUM_CLASSES, UNSEEN_COUNT, TokenTree
from viewtide.llm.tokens import Ragged
from viewtide.llm.vocabulary import (
    NUM_SHARED_SYMBOLS,
    Alphabet,
    TokenTable,
    Vocabulary,
    count_tokens,
    tokenise,
    unpack_tokens,
)
from viewtide.llm.window_network import CONTEXT_RADIUS, TreePaths, WindowNetwork
from viewtide.llm.workers import with_derived_columns
from viewtide.operators.rows import union_all
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import release_staged, stage

_TEXT_BOUNDARY = -1
_BATCH_SIZE = 2000
_ROUND_GROWTH_FACTOR = 8
# Replicas need a shared hidden representation before they can train independently for long. A task therefore
# trains on no more tokens than the model has already seen, clamped to these bounds.
_FEWEST_TASK_TOKENS = 1 << 22
_MOST_TASK_TOKENS = 1 << 23
_SCORING_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class MaskedModel:
    """A corpus vocabulary with token counts, and the ``state`` of the network trained on that corpus."""

    vocabulary: Vocabulary
    state: np.ndarray


def fit_masked_model(
    docs: DataFrame, epochs: int = 1, head_size: int = 1 << 18
) -> MaskedModel:
    """Count tokens and train on every full ``text``, including duplicates. Null and empty texts are ignored.

    Up to ``head_size`` tokens get dedicated weights, which bounds the broadcast size: 120 bytes per token plus
    8 MB for the shared symbols. Empty input gives an untrained model. The number of parallel replicas depends on the
    token count rather than the partition count, but as with any SGD the weights depend on row order.
    """
    texts = tokenise(docs)
    model = _fit_from_tokens(texts, epochs, head_size)
    release_staged(texts.rows)
    return model


def score_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, total ``log_likelihood`` in nats, and ``pseudo_perplexity``, computed on the full ``text``.

    An out-of-vocabulary token is treated as half as frequent as a token seen once. A null text or one
    without tokens has a log-likelihood of 0 and a null perplexity. The row count is preserved, including for
    empty input. Existing columns with these three names are replaced, and all others are kept. Each text is
    processed by a single task, which holds a few numbers per character in memory.
    """
    return _join_scores(docs, tokenise(docs), model)


def fit_and_score_likelihood(
    docs: DataFrame, epochs: int = 1, head_size: int = 1 << 18
) -> DataFrame:
    """Run ``fit_masked_model`` and ``score_likelihood`` on the same documents, tokenising them only once."""
    texts = tokenise(docs)
    return _join_scores(docs, texts, _fit_from_tokens(texts, epochs, head_size))


def build_network(tree: TokenTree, state: np.ndarray | None = None) -> WindowNetwork:
    """Build the network for a tree's symbols. Input symbol 0 marks a text boundary, and the ranks start at 1."""
    n_ranks = tree.unseen + 1
    if state is None:
        return WindowNetwork.untrained(n_ranks + 1, tree.class_priors, n_ranks)
    return WindowNetwork(n_ranks + 1, NUM_CLASSES, state, n_ranks)


def _fit_from_tokens(texts: TokenTable, epochs: int, head_size: int) -> MaskedModel:
    vocabulary = count_tokens(texts, head_size)
    network = build_network(vocabulary.alphabet.tree)
    tokens_seen = 0
    for epoch in range(epochs):
        for rows, n_tokens in (
            [(texts.rows, texts.n_tokens)] if epoch else _split_training_rounds(texts)
        ):
            n_replicas = math.ceil(
                n_tokens / min(max(tokens_seen, _FEWEST_TASK_TOKENS), _MOST_TASK_TOKENS)
            )
            if n_replicas:
                _train_round(network, vocabulary.alphabet, rows, n_replicas)
            tokens_seen += n_tokens
    return MaskedModel(vocabulary, network.state)


def _split_training_rounds(
    texts: TokenTable, fraction: float = 1.0
) -> Iterator[tuple[DataFrame, int]]:
    """Yield random splits of the texts in increasing size, each with its token count."""
    if texts.n_tokens <= _FEWEST_TASK_TOKENS:
        yield texts.rows, texts.n_tokens
        return
    # Sampling values are strictly positive, so the recursion ends even if a single text exceeds the first round's size.
    in_sample = (pmod(xxhash64("text_key"), lit(1 << 52)) + 1) / (
        1 << 52
    ) <= fraction / _ROUND_GROWTH_FACTOR
    sample = TokenTable.store(texts.rows.filter(in_sample))
    yield from _split_training_rounds(sample, fraction / _ROUND_GROWTH_FACTOR)
    release_staged(sample.rows)
    yield texts.rows.filter(~in_sample), texts.n_tokens - sample.n_tokens


def _train_round(
    network: WindowNetwork, alphabet: Alphabet, rows: DataFrame, n_replicas: int
) -> None:
    """Run one training round, updating ``network`` in place."""
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        (alphabet, network.state)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_alphabet, state = broadcast_model.value
        initial_network = build_network(task_alphabet.tree, state)
        replica = build_network(task_alphabet.tree, state.copy())
        for batch in batches:
            tokens = unpack_tokens(batch["tokens"])
            for symbol_batch in _iter_symbol_batches(
                Ragged(task_alphabet.spell(tokens.values)[0], tokens.offsets),
                task_alphabet.tree,
            ):
                replica.learn(*symbol_batch)
        yield from iter_row_updates(
            TaskContext.get().partitionId(), initial_network.tables, replica.tables
        )

    merge_updates(
        rows.select("tokens")
        .coalesce(n_replicas)
        .mapInArrow(train_partition, UPDATES_SCHEMA),
        n_replicas,
        network.tables,
    )
    broadcast_model.destroy()


def _iter_symbol_batches(
    ranks: Ragged, tree: TokenTree
) -> Iterator[tuple[np.ndarray, np.ndarray, TreePaths]]:
    """Yield batches of symbols with surrounding context, and their target paths. Boundary markers separate the texts."""
    stream = np.full(
        len(ranks.values) + CONTEXT_RADIUS * len(ranks.offsets), _TEXT_BOUNDARY
    )
    stream[np.arange(len(ranks.values)) + CONTEXT_RADIUS * (ranks.owners + 1)] = (
        ranks.values
    )
    for start in range(0, len(stream) - 2 * CONTEXT_RADIUS, _BATCH_SIZE):
        batch = stream[start : start + _BATCH_SIZE + 2 * CONTEXT_RADIUS]
        yield batch - _TEXT_BOUNDARY, *tree.paths(batch[CONTEXT_RADIUS:-CONTEXT_RADIUS])


def _join_scores(docs: DataFrame, texts: TokenTable, model: MaskedModel) -> DataFrame:
    """Score the texts and join the results to the documents on ``text_key``. Releases ``texts``, so it cannot be reused."""
    partial_scores = stage(_compute_network_scores(texts.rows, model))
    release_staged(texts.rows)
    rare_tokens = partial_scores.select("text_key", explode("rare").alias("token"))
    rare_counts = join_dimension(rare_tokens, model.vocabulary.table, ["token"], "left")
    rare_terms = rare_counts.select(
        "text_key", log(coalesce("n", lit(UNSEEN_COUNT))).alias("term")
    )
    scores = stage(
        union_all([partial_scores.drop("rare"), rare_terms])
        .groupBy("text_key")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.sum("term") / count("n_tokens")).alias("log_likelihood"),
        )
    )
    release_staged(partial_scores)
    base_docs = docs.drop("n_tokens", "log_likelihood", "pseudo_perplexity")
    keyed_docs = base_docs.select(
        struct("*").alias("row"), fingerprint("text").alias("text_key")
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens")).alias(
        "pseudo_perplexity"
    )
    scored_docs = join_dimension(keyed_docs, scores, ["text_key"], "left")
    return scored_docs.select(
        *get_struct_fields("row", base_docs.columns),
        "n_tokens",
        "log_likelihood",
        perplexity,
    )


def _compute_network_scores(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each text's ``n_tokens``, ``rare`` tokens and ``term``, its score excluding the rare tokens' log counts."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (model.vocabulary.alphabet, model.state)
    )

    def score_batch(packed_tokens: pa.Array) -> list:
        (alphabet, state), tokens = broadcast_model.value, unpack_tokens(packed_tokens)
        network, (ranks, rare_indices) = build_network(
            alphabet.tree, state
        ), alphabet.spell(tokens.values)
        symbol_batches = _iter_symbol_batches(
            Ragged(ranks, tokens.offsets), alphabet.tree
        )
        log_probs = np.concatenate(
            [
                np.empty(0),
                *(network.log_probabilities(*batch) for batch in symbol_batches),
            ]
        )
        log_probs[rare_indices] -= np.log(
            alphabet.shared_uses[tokens.values[rare_indices] % NUM_SHARED_SYMBOLS]
        )
        rare_tokens = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, tokens.offsets), tokens.values[rare_indices]
        )
        return [
            tokens.lengths,
            np.bincount(tokens.owners, log_probs, len(packed_tokens)),
            rare_tokens,
        ]

    output_schema = "n_tokens long, term double, rare array<long>"
    return with_derived_columns(
        texts, col("tokens"), score_batch, output_schema, _SCORING_BATCH_BYTES
    ).drop("tokens")
