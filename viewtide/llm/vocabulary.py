"""Tokenisation, exact token counts, and the mapping from tokens to the symbols used by the network.

The counts are a Spark table that grows with the corpus. Only the alphabet is held in memory, and it is bounded:
each token in the vocabulary's head has its own symbol, and rarer tokens share hash buckets (shared symbols).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, zeroifnull

from viewtide.llm.columns import fingerprint
from viewtide.llm.token_tree import UNSEEN_COUNT, TokenTree
from viewtide.llm.tokens import Ragged, to_byte_arrays, hash_words
from viewtide.llm.workers import coalesce_batches, sanitize_text, with_derived_columns
from viewtide.session import overridden
from viewtide.sources.scratch import stage, stage_with_metrics

NUM_SHARED_SYMBOLS = 1 << 16

_TOKEN_BYTES = 8
_COUNTING_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class Alphabet:
    """Symbols ranked by frequency. ``ranks`` lists the ranks of the ``head`` tokens, then of the shared symbols.

    ``shared_uses`` holds the total token count of each shared symbol.
    """

    head: pd.Index
    ranks: np.ndarray
    shared_uses: np.ndarray
    tree: TokenTree

    def spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of each token's symbol and the indices of the tokens that map to shared symbols."""
        symbols = self.head.get_indexer(tokens)
        rare_indices = np.flatnonzero(symbols < 0)
        symbols[rare_indices] = (
            len(self.head) + tokens[rare_indices] % NUM_SHARED_SYMBOLS
        )
        return self.ranks.take(symbols), rare_indices


@dataclass(frozen=True)
class Vocabulary:
    """A corpus vocabulary. ``table`` holds each ``token`` with its count ``n`` and is staged in scratch storage."""

    table: DataFrame
    alphabet: Alphabet


@dataclass(frozen=True)
class TokenTable:
    """A staged table with the ``text_key`` and the packed ``tokens`` of each text."""

    rows: DataFrame
    n_tokens: int

    @classmethod
    def store(cls, df: DataFrame) -> "TokenTable":
        with overridden(
            df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            staged_df, metrics = stage_with_metrics(
                df, n_bytes=zeroifnull(F.sum(length("tokens")))
            )
        return cls(staged_df, metrics["n_bytes"] // _TOKEN_BYTES)


def tokenise(docs: DataFrame) -> TokenTable:
    """Tokenise each full ``text`` once into lowercased words and runs of symbols, stored as 64-bit hashes."""

    def pack_tokens(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = hash_words(texts.to_pylist(), with_symbols=True)
        buffers = [
            None,
            pa.py_buffer((offsets * _TOKEN_BYTES).astype(np.int32)),
            pa.py_buffer(hashes),
        ]
        return [pa.Array.from_buffers(pa.binary(), len(texts), buffers)]

    keyed_docs = docs.select(fingerprint("text").alias("text_key"), "text")
    return TokenTable.store(
        with_derived_columns(
            keyed_docs, sanitize_text("text"), pack_tokens, "tokens binary"
        ).drop("text")
    )


def unpack_tokens(tokens: pa.Array) -> Ragged:
    """Decode the packed ``tokens`` column of a ``TokenTable`` into a ragged array with one row per text."""
    data, offsets = to_byte_arrays(tokens)
    return Ragged(data.view(np.int64), offsets // _TOKEN_BYTES)


def count_tokens(token_table: TokenTable, head_size: int) -> Vocabulary:
    """Count every token and build the vocabulary.

    The head holds at most ``head_size`` of the most frequent tokens. Tokens with equal counts are all included or
    all excluded.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrow_table in coalesce_batches(batches, _COUNTING_BATCH_BYTES):
            tokens = np.concatenate(
                [unpack_tokens(chunk).values for chunk in arrow_table["tokens"].chunks]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "n"]
            )

    partial_counts = token_table.rows.select("tokens").mapInArrow(
        count_partition, "token long, n long"
    )
    token_counts = stage(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    # Safe to collect: N token occurrences give fewer than sqrt(2N) distinct counts.
    count_histogram = (
        token_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    tail_counts = count_histogram["n"].to_numpy()[
        np.cumsum(count_histogram["count"].to_numpy()) > head_size
    ]
    is_shared = (col("n") <= int(tail_counts.max(initial=0))).alias("is_shared")
    symbol = (
        when(is_shared, pmod("token", lit(NUM_SHARED_SYMBOLS)))
        .otherwise(col("token"))
        .alias("symbol")
    )
    return Vocabulary(
        token_counts,
        _build_alphabet(
            token_counts.groupBy(is_shared, symbol).agg(F.sum("n").alias("n")).toArrow()
        ),
    )


def _build_alphabet(symbol_counts: pa.Table) -> Alphabet:
    """Rank symbols by frequency. Empty hash buckets get the last rank, which is reserved for unseen tokens."""
    ranked = symbol_counts.sort_by(
        [("n", "descending"), ("is_shared", "ascending"), ("symbol", "ascending")]
    )
    is_shared, symbols, counts = (
        ranked[name].to_numpy() for name in ("is_shared", "symbol", "n")
    )
    shared_ranks = np.full(NUM_SHARED_SYMBOLS, len(counts))
    shared_counts = np.full(NUM_SHARED_SYMBOLS, UNSEEN_COUNT)
    shared_ranks[symbols[is_shared]], shared_counts[symbols[is_shared]] = (
        np.flatnonzero(is_shared),
        counts[is_shared],
    )
    distinct_counts, group_sizes = np.unique(counts, return_counts=True)
    ranks = np.append(np.flatnonzero(~is_shared), shared_ranks).astype(np.int32)
    return Alphabet(
        pd.Index(symbols[~is_shared]),
        ranks,
        shared_counts,
        TokenTree(distinct_counts[::-1], group_sizes[::-1]),
    )
