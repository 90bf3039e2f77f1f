"""Vectorized shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa

from viewtide.llm.tokens import Ragged, to_byte_arrays, hash_runs, mix, sorted_unique

# Must be prime so that every stride visits all slots.
SIGNATURE_LENGTH = 211

_RANK_BITS = 8
_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_CANDIDATES_PER_BATCH = 1 << 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, lowercasing ASCII only.

    A text shorter than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    text_bytes = to_byte_arrays(texts)
    lowercased = _LOWERCASE_TABLE.take(
        np.insert(text_bytes.values, text_bytes.offsets[1:], ord(" "))
    )
    words = hash_runs(
        Ragged.from_lengths(lowercased, text_bytes.lengths + 1),
        _IS_WORD_BYTE.take(lowercased),
    )
    remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.zeros_like(words.values)
    for offset in range(shingle_size):
        hashes = mix(
            hashes + np.roll(words.values, -offset) * (remaining_words > offset)
        )

    shingle_counts = np.minimum(
        words.lengths, np.maximum(words.lengths - shingle_size + 1, 1)
    )
    shingle_sets = [
        sorted_unique(hashes[start : start + count])
        for start, count in zip(words.offsets, shingle_counts)
    ]
    return Ragged.from_lengths(
        np.concatenate(shingle_sets), [len(shingles) for shingles in shingle_sets]
    )


def super_minhash(sets: Ragged) -> np.ndarray:
    """Return one signature of ``SIGNATURE_LENGTH`` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element visits the slots in its own permutation, generating a candidate value from its rank in
    that permutation plus a random fraction; each slot keeps the minimum. An element that is the minimum in
    one slot is less likely to be the minimum in another, which reduces variance. Later ranks always give
    larger values, so a set can stop early once all its slots are filled. The permutation is defined by a
    random start and stride, which for any pair of slots is as random as a full shuffle and needs no
    per-element state.
    """
    signatures = np.full((len(sets.lengths), SIGNATURE_LENGTH), _EMPTY_SLOT)
    elements = sets.values
    set_indices = sets.owners
    rank = 0
    while len(elements):
        n_ranks = min(
            max(rank // 2, 1),
            max(_CANDIDATES_PER_BATCH // len(elements), 1),
            SIGNATURE_LENGTH - rank,
        )
        ranks = np.arange(rank, rank + n_ranks, dtype=np.uint64)[:, None]
        starts = (elements & 0xFFFFFFFF) * SIGNATURE_LENGTH >> 32
        strides = ((elements >> 32) * (SIGNATURE_LENGTH - 1) >> 32) + 1
        slots = (starts + ranks * strides).astype(np.uint16) % SIGNATURE_LENGTH
        candidates = ranks << (64 - _RANK_BITS) | mix(elements + ranks) >> _RANK_BITS
        np.minimum.at(
            signatures.reshape(-1),
            (set_indices * SIGNATURE_LENGTH + slots).ravel(),
            candidates.ravel(),
        )
        has_empty_slots = (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
        elements = elements[has_empty_slots]
        set_indices = set_indices[has_empty_slots]
        rank = rank + n_ranks
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each signature, hashed from the band's index and values."""
    n_bands = SIGNATURE_LENGTH // rows_per_band
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix(keys + signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)
