"""Language identification with support for multilingual documents.

Each language has a character n-gram model that assigns a likelihood to every word. A document is modelled
as a mixture in which each word comes from one language. Expectation-maximisation estimates the proportions,
and a language is added to the mixture only if it improves the log-likelihood by more than a penalty (based on
Lui, Lau and Baldwin, TACL 2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from viewtide.llm.tokens import LETTER, MARK, Ragged, character_kinds, to_code_points
from viewtide.llm.workers import (
    prepare_workers,
    sanitize_text,
    iter_slices,
    with_derived_columns,
)
from viewtide.operators.skew import coalesce_for_sketch

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_PRIOR_COUNT = 8.0
_UNSEEN_CHAR_PROBABILITY = 1e-3
# Cap on one word's evidence against a language, in nats, so that a name or an address cannot outweigh a sentence.
_MAX_WORD_EVIDENCE = 10.0
_EM_ITERATIONS = 12
_WORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model. ``counts`` has one column per language: hashed n-gram counts, then the character total."""

    languages: tuple[str, ...]
    counts: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model by counting the character n-grams of ``text`` per ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are each counted. The model uses
    1 MiB per language regardless of corpus size. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    examples = coalesce_for_sketch(labelled.select("lang", sanitize_text("text")))
    profiles = (
        examples.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            collect_list(
                struct(col("bucket").cast("int"), col("n").cast("float"))
            ).alias("grams")
        )
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    counts = np.zeros((_NUM_BUCKETS + 1, len(profiles)), np.float32)
    for lang_index, ngrams in enumerate(profiles["grams"]):
        buckets, totals = ngrams.values.flatten()
        counts[buckets.to_numpy(), lang_index] = totals.to_numpy()
    return LanguageModel(tuple(profiles["lang"].to_pylist()), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (with their shares, descending), computed on the full ``text``.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.
    ``lang_pred`` is the dominant language, with ties broken by name. ``score`` is its share of the
    words times its probability relative to the languages excluded from the mixture.

    Null texts, texts without letters, and all texts if the model is empty, get ``und``, a score of 0 and
    no languages. The row count is preserved, and existing columns with these names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_derived_columns(
        docs,
        sanitize_text("text"),
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        output_schema,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose dominant language scores at least ``min_score``.

    Null texts and texts without letters are always dropped. An empty model keeps all other rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return identified.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


class _LetterStream:
    """Texts concatenated into one array of lowercase letters, with a 0 after each word and zero padding between texts."""

    def __init__(self, texts: Sequence[str]):
        characters = to_code_points(
            ["", *(text.lower() for text in texts)], padding=_NGRAM_ORDER - 1
        )
        kinds = character_kinds().take(characters.values)
        has_letter = np.maximum.reduceat(kinds, characters.offsets[:-1]) == LETTER
        in_word = (kinds >= MARK) & np.repeat(has_letter, characters.lengths)
        prev_in_word = np.roll(in_word, 1)
        is_word_or_terminator = in_word | prev_in_word
        keep_mask = is_word_or_terminator.copy()
        keep_mask[characters.offsets[1:, None] - np.arange(1, _NGRAM_ORDER)] = True
        is_word_start = in_word & ~prev_in_word

        self.symbols = (characters.values * in_word)[keep_mask]
        self.is_spelled = is_word_or_terminator[keep_mask]
        word_offsets = np.searchsorted(
            np.flatnonzero(is_word_start), characters.offsets[1:]
        )
        self.word_starts = Ragged(
            np.flatnonzero(is_word_start[keep_mask]), word_offsets
        )


def _hash_ngrams(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """For each n from 1 to ``_NGRAM_ORDER``, yield the hash buckets of the n-grams ending at each symbol."""
    hashes = np.zeros(len(symbols), np.uint32)
    for _ in range(_NGRAM_ORDER):
        hashes = (np.roll(hashes, 1) + symbols + 1) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        yield hashes >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                symbols = _LetterStream(texts.to_pylist()).symbols
                lang_counts = counts[lang.as_py()]
                lang_counts[_NUM_BUCKETS] += len(symbols) - (_NGRAM_ORDER - 1)
                for buckets in _hash_ngrams(symbols):
                    np.add.at(lang_counts, buckets[_NGRAM_ORDER - 1 :], 1)
    for lang, lang_counts in counts.items():
        nonzero_buckets = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "n": lang_counts[nonzero_buckets],
            }
        )


def _compute_word_log_likelihoods(
    stream: _LetterStream, counts: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods by language and word, relative to each word's most likely language."""
    bounds = np.append(stream.word_starts.values, len(stream.symbols))
    log_likelihoods = np.empty((counts.shape[1], len(bounds) - 1), np.float32)
    for start in range(0, len(bounds) - 1, _WORDS_PER_BATCH):
        batch_bounds = bounds[start : start + _WORDS_PER_BATCH + 1]
        span = slice(batch_bounds[0] - (_NGRAM_ORDER - 1), batch_bounds[-1])
        # Smooth each order towards the next lower one, whose n-gram counts also serve as its context counts.
        probs = np.float32(_UNSEEN_CHAR_PROBABILITY)
        context_counts = counts[_NUM_BUCKETS]
        for buckets in _hash_ngrams(stream.symbols[span]):
            ngram_counts = counts.take(buckets, axis=0)
            probs = (
                np.minimum(ngram_counts, context_counts) + _PRIOR_COUNT * probs
            ) / (context_counts + _PRIOR_COUNT)
            context_counts = np.roll(ngram_counts, 1, axis=0)
        log_probs = (
            np.log(np.ascontiguousarray(probs.T) + np.finfo(np.float32).tiny)
            * stream.is_spelled[span]
        )
        log_likelihoods[:, start : start + _WORDS_PER_BATCH] = np.add.reduceat(
            log_probs, batch_bounds[:-1] - span.start, axis=1
        )
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_WORD_EVIDENCE
    )


def _estimate_shares(
    likelihoods: np.ndarray, n_words: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run expectation-maximisation over each text's ``allowed`` languages and return the shares and log-likelihood."""
    starts = np.cumsum(n_words) - n_words
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_ITERATIONS):
        joint = np.repeat(shares, n_words, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        shares = np.add.reduceat(joint / marginal, starts, axis=1)
        shares /= shares.sum(axis=0)
        shares[shares < 1e-12] = 0
    return shares, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)


def _select_mixtures(
    log_likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily add languages while the gain exceeds the penalty. Return shares by language and text, and scores."""
    likelihoods = np.exp(log_likelihoods)
    monolingual_ll = np.add.reduceat(
        log_likelihoods, np.cumsum(n_words) - n_words, axis=1, dtype=np.float64
    )
    unrestricted_shares, upper_bound_ll = _estimate_shares(
        likelihoods, n_words, np.ones(monolingual_ll.shape, bool)
    )
    rank = np.argsort(np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(n_words)

    shares = (
        np.arange(len(monolingual_ll))[:, None] == monolingual_ll.argmax(axis=0)
    ).astype(np.float64)
    best_ll = monolingual_ll.max(axis=0)
    active = np.ones(len(n_words), bool)
    for size in range(2, len(monolingual_ll) + 1):
        active &= upper_bound_ll - best_ll > min_gain
        if not active.any():
            break
        active_likelihoods = likelihoods.compress(np.repeat(active, n_words), axis=1)
        candidate_shares, candidate_ll = _estimate_shares(
            active_likelihoods, n_words[active], rank[:, active] < size
        )
        accepted = candidate_ll - best_ll[active] > min_gain[active]
        active[active] = accepted
        shares[:, active], best_ll[active] = (
            candidate_shares[:, accepted],
            candidate_ll[accepted],
        )

    shares /= shares.sum(axis=0)
    dominant_ll = np.take_along_axis(
        monolingual_ll, shares.argmax(axis=0)[None], axis=0
    )
    excluded_odds = np.exp(np.minimum(monolingual_ll - dominant_ll, 0)).sum(
        axis=0, where=shares == 0
    )
    return shares, shares.max(axis=0) / (1 + excluded_odds)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[list, np.ndarray, list]:
    stream = _LetterStream(texts.to_pylist())
    n_words = stream.word_starts.lengths
    nonempty_rows = np.flatnonzero(n_words)
    scores = np.zeros(len(texts))
    mixtures = [[] for _ in range(len(texts))]
    if model.languages and len(nonempty_rows):
        shares, scores[nonempty_rows] = _select_mixtures(
            _compute_word_log_likelihoods(stream, model.counts),
            n_words[nonempty_rows],
            penalty,
        )
        for row, row_shares in zip(nonempty_rows, shares.T.tolist()):
            detected = [
                (lang, share)
                for lang, share in zip(model.languages, row_shares)
                if share
            ]
            mixtures[row] = sorted(detected, key=lambda pair: -pair[1])
    return (
        [mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures],
        scores,
        mixtures,
    )
