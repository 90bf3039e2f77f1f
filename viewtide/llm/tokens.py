"""Vectorized conversion of text batches to NumPy arrays of characters or 64-bit token hashes."""

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)


class Ragged(NamedTuple):
    """Ragged array with one list per text. The list for text ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively with one SplitMix64 step (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_code_points(texts: Sequence[str], padding: int = 1) -> Ragged:
    """Return the code points of each text, followed by ``padding`` spaces."""
    joined = (" " * padding).join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(code_points, [len(text) + padding for text in texts])


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to ``SPACE``, ``SYMBOL``, ``DIGIT``, ``MARK`` or ``LETTER``."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(all_characters), SYMBOL, np.uint8)
    for kind, pattern in (
        (SPACE, r"\s+"),
        (DIGIT, r"\p{N}+"),
        (MARK, r"\p{M}+"),
        (LETTER, r"\p{L}+"),
    ):
        for match in regex.finditer(pattern, all_characters):
            kinds[match.start() : match.end()] = kind
    return kinds


def hash_runs(characters: Ragged, classes: np.ndarray) -> Ragged:
    """Hash each maximal run of same-class characters. Class 0 is skipped as a separator and must end every text."""
    is_run_start = np.ones(len(classes), bool)
    np.not_equal(classes[1:], classes[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(classes))
    positions = np.arange(len(classes))
    positions -= np.repeat(starts, lengths)
    # Each position in a run has a random multiplier, which makes the sum a universal hash.
    terms = mix(np.arange(lengths.max(), dtype=np.uint64)).take(positions)
    terms *= characters.values + np.uint32(1)
    hashes = np.add.reduceat(terms, starts)
    is_token = classes[starts] != 0
    return Ragged(
        mix(hashes[is_token]), np.searchsorted(starts[is_token], characters.offsets)
    )


def hash_words(texts: Sequence[str], with_symbols: bool = False) -> Ragged:
    """Hash lowercased alphanumeric runs and, if ``with_symbols`` is set, runs of other non-whitespace characters."""
    characters = to_code_points([text.lower() for text in texts])
    kinds = character_kinds().take(characters.values)
    return hash_runs(
        characters, np.minimum(kinds, DIGIT) if with_symbols else kinds >= DIGIT
    )


def to_byte_arrays(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    _, offsets, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
