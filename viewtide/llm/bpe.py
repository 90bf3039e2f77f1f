"""Byte-level byte-pair encoding (BPE) with a finite-state transducer, plus streaming decoding.

Merges never cross a final token boundary, so the bytes on either side of a boundary encode
independently. A non-deterministic transducer can therefore guess where the current token starts.
It is determinised lazily, one transition at a time as input is read: tokens common to all candidate
tokenizations are emitted, and the remaining bytes become the next state. The output delay is
bounded by the vocabulary, not by the text length (Berglund and van der Merwe, NCMA 2023).
"""

import base64
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from viewtide.llm.tokens import (
    MARK,
    SPACE,
    SYMBOL,
    to_byte_arrays,
    character_kinds,
    to_code_points,
)
from viewtide.llm.workers import sanitize_text, with_derived_columns
from viewtide.sources import files

_DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Contraction suffixes. Each forms a separate piece together with its leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_BYTES_PER_TOKEN_ID = 4
_NO_MERGE_RANK = 1 << 32
_CACHE_SIZE = 1 << 19
_LONG_PIECE_THRESHOLD = 48
_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 13


class _BoundedCache(dict):
    """A cache that computes entries on first access and evicts all of them when it reaches capacity."""

    def __init__(self, loader: Callable, capacity: int):
        self._build, self._capacity = loader, capacity

    def __missing__(self, key: bytes):
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._build(key)
        return value


class BpeEncoder:
    """Encodes pieces as packed little-endian 32-bit token IDs, caching up to ``cache_size`` transitions."""

    def __init__(self, ranks: dict[bytes, int], cache_size: int = _CACHE_SIZE):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._token_openings = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self.step = _BoundedCache(self._determinise, cache_size).__getitem__
        self.finish = _BoundedCache(self._merge, cache_size).__getitem__

    def run(self, piece: bytes) -> bytes:
        """Encode a single piece, one byte at a time."""
        output, state = bytearray(), b""
        for pos in range(len(piece)):
            emitted, state = self.step(state + piece[pos : pos + 1])
            output += emitted
        return bytes(output + self.finish(state))

    def run_all(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of pieces in lockstep, looking up each distinct transition once per step."""
        lengths = pc.binary_length(pieces).to_numpy()
        order = np.argsort(lengths, kind="stable")
        pieces = pieces.take(order)
        lengths = lengths[order]
        n_short = np.searchsorted(lengths, _LONG_PIECE_THRESHOLD)
        outputs = states = pa.repeat(b"", n_short)
        active, results = pieces[:n_short], []
        for pos, n_finished in enumerate(np.bincount(lengths[:n_short])):
            final_states = states[:n_finished].dictionary_encode()
            last_ids = _to_binary_array(
                map(self.finish, final_states.dictionary.to_pylist())
            ).take(final_states.indices)
            results.append(_concat_binary(outputs[:n_finished], last_ids))
            active = active[n_finished:]
            if len(active):
                pending = _concat_binary(
                    states[n_finished:], pc.binary_slice(active, pos, pos + 1)
                ).dictionary_encode()
                emitted, next_states = zip(
                    *map(self.step, pending.dictionary.to_numpy(zero_copy_only=False))
                )
                outputs = _concat_binary(
                    outputs[n_finished:],
                    _to_binary_array(emitted).take(pending.indices),
                )
                states = _to_binary_array(next_states).take(pending.indices)
        results.append(_to_binary_array(map(self.run, pieces[n_short:].to_pylist())))
        return pa.concat_arrays(results).take(np.argsort(order))

    def _determinise(self, pending: bytes) -> tuple[bytes, bytes]:
        """Return the IDs that are safe to emit and the next state. ``pending`` is a state plus the next byte."""
        if pending in self._token_openings:
            return b"", pending
        starts = (
            pos
            for pos in range(1, len(pending) + 1)
            if pending[pos:] in self._token_openings
        )
        common_ids = os.path.commonprefix(
            [self.finish(pending[:pos]) for pos in starts]
        )
        common_ids = common_ids[
            : len(common_ids) - len(common_ids) % _BYTES_PER_TOKEN_ID
        ]
        return (
            common_ids,
            pending[
                sum(
                    self._lengths[token_id]
                    for (token_id,) in struct.iter_unpack("<I", common_ids)
                ) :
            ],
        )

    def _merge(self, state: bytes) -> bytes:
        """Return the packed IDs of a final state, merging the lowest-ranked pair first and the leftmost on ties."""
        get_rank = self._ranks.get
        parts = [state[pos : pos + 1] for pos in range(len(state))]
        pair_ranks = [
            get_rank(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE_RANK:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = get_rank(
                    parts[pos - 1] + parts[pos], _NO_MERGE_RANK
                )
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank(parts[pos] + parts[pos + 1], _NO_MERGE_RANK)
        return struct.pack(f"<{len(parts)}I", *map(get_rank, parts))


class Tokenizer:
    """A BPE tokenizer whose ranks are both token IDs and merge priorities. All 256 bytes must have a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load one Base64 token and rank per line. Defaults to the 50k vocabulary in the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{_DEFAULT_RANKS_FILE}"
        )
        entries = map(str.split, files.read_text(spark, path).strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text. A piece found in the vocabulary is encoded as that single token."""
        pieces = split_pieces(texts)
        distinct = pieces.values.dictionary_encode()
        exact_match_ids = self._packed_ids.take(
            pc.index_in(distinct.dictionary, self._tokens)
        )
        ids = pc.coalesce(
            exact_match_ids, self._transducer.run_all(distinct.dictionary)
        ).take(distinct.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), b"")

    def decode(self, chunks: Iterable[np.ndarray | pa.Array]) -> Iterator[str]:
        """Decode a stream of token ID chunks. Null or unknown IDs become U+FFFD."""
        return decode_utf8(map(self._spell, chunks))

    def _spell(self, ids: np.ndarray | pa.Array) -> bytes:
        ids = np.asarray(ids)
        indices = np.where(
            (ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens) - 1
        ).astype(np.int64)
        return to_byte_arrays(
            self._tokens.take(indices).fill_null("\N{REPLACEMENT CHARACTER}".encode())
        ).values.tobytes()

    @cached_property
    def _transducer(self) -> BpeEncoder:
        return BpeEncoder(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with nulls for unused IDs and a trailing null sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return _to_binary_array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)))

    @cached_property
    def _packed_ids(self) -> pa.Array:
        return _to_binary_array(
            struct.pack("<I", rank) for rank in range(len(self._tokens))
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` and add ``n_tokens`` and ``token_ids``, without truncation or special tokens.

    The IDs are an array or, if ``packed``, little-endian unsigned 32-bit integers that data loaders can
    memory-map. ``round_trip`` also decodes them into ``decoded`` in the same pass. Null text is treated
    as empty and has no IDs. The output has one row per input row, and existing columns with these names
    are replaced. Each text is encoded by a single task, so task memory grows with the longest text.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer(tokenizer.ranks)
    )

    def encode_batch(texts: pa.Array) -> list:
        encoded = broadcast_tokenizer.value.encode(texts)
        data, offsets = to_byte_arrays(encoded)
        id_lists = pa.ListArray.from_arrays(
            offsets // _BYTES_PER_TOKEN_ID, data.view("<i4")
        )
        decoded = (
            [_decode_lists(id_lists, broadcast_tokenizer.value)] if round_trip else []
        )
        return [
            np.diff(offsets) // _BYTES_PER_TOKEN_ID,
            encoded if packed else id_lists,
            *decoded,
        ]

    schema = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return with_derived_columns(
        docs, sanitize_text("text"), encode_batch, schema, _BYTES_PER_BATCH
    )


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``token_ids`` array, adding or replacing ``decoded``. A null array decodes to an empty string."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer(tokenizer.ranks)
    )
    ids = coalesce("token_ids", array())
    return with_derived_columns(
        docs,
        ids,
        lambda id_lists: [_decode_lists(id_lists, broadcast_tokenizer.value)],
        "decoded string",
    )


def decode_utf8(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 incrementally, emitting each character once it is complete. Malformed bytes become U+FFFD.

    The state is the number of continuation bytes still expected. Any other byte resets it, so it depends
    only on a chunk's last three bytes. Everything before an incomplete character is decoded in bulk.
    """
    buffered = b""
    for chunk in chunks:
        data, n_missing, n_seen = buffered + chunk, 0, 0
        for byte in data[-3:]:
            if 0x80 <= byte < 0xC0:
                n_missing = max(n_missing - 1, 0)
                n_seen = n_seen + 1
            else:
                n_missing = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
                n_seen = 1
        n_complete = len(data) - n_seen if n_missing else len(data)
        buffered = data[n_complete:]
        yield data[:n_complete].decode(errors="replace")
    if buffered:
        yield buffered.decode(errors="replace")


def split_pieces(texts: pa.Array) -> pa.ListArray:
    r"""Pre-tokenize each text into UTF-8 pieces that are encoded independently. The pieces are the matches of

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

    Comparing adjacent characters is several times faster than running the regex.
    """
    code_points, offsets = to_code_points(texts.to_pylist(), padding=0)
    char_classes = character_kinds().take(code_points)
    char_classes[char_classes == MARK] = SYMBOL
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[offsets] = True
    is_piece_start = np.ones(len(code_points) + 1, bool)
    is_piece_start[1:-1] = char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. A plain space is prepended to the next piece.
    is_last_space = (
        (char_classes[:-1] == SPACE) & is_piece_start[1:-1] & ~is_text_start[1:-1]
    )
    is_piece_start[:-2] |= is_last_space
    is_piece_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_piece_start |= is_text_start

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data = to_byte_arrays(texts).values
    is_start_byte = np.append((data & 0xC0) != 0x80, True)
    is_start_byte[is_start_byte] = is_piece_start
    boundaries = np.flatnonzero(is_start_byte).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, to_byte_arrays(texts).offsets), pieces
    )


def _decode_lists(id_lists: pa.Array, tokenizer: Tokenizer) -> list[str]:
    def iter_chunks(ids: pa.Array) -> Iterator[pa.Array]:
        return (
            ids[start : start + _IDS_PER_BATCH]
            for start in range(0, len(ids), _IDS_PER_BATCH)
        )

    return ["".join(tokenizer.decode(iter_chunks(ids.values))) for ids in id_lists]


def _to_binary_array(values: Iterable[bytes | None]) -> pa.Array:
    return pa.array(list(values), pa.binary())


def _concat_binary(left: pa.Array, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, b"")
