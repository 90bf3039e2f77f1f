"""Exact counts of all frequent phrases in a corpus, without shuffling the text of the many rare ones.

A phrase's count is bounded by that of its rarest sub-phrase and by that of its hash. Two screening passes therefore
aggregate counts by hash: first for unigrams and bigrams, then for longer phrases whose bigrams passed. Frequent hashes
are stored in a bitmap of bounded size. A final pass counts the remaining candidates exactly. Hash collisions or a
saturated bitmap only send false positives to that pass; a frequent phrase is never dropped.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit, make_valid_utf8

from viewtide.llm.tokens import to_byte_arrays, mix
from viewtide.llm.workers import coalesce_batches, prepare_workers, sanitize_text
from viewtide.operators.skew import estimate_size_bytes
from viewtide.session import get_shuffle_partitions
from viewtide.sources.scratch import release_staged, stage, stage_with_metrics

_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _BREAKS + _BLANKS,
    ascii_lowercase.encode() + b"." * len(_BREAKS) + b" " * len(_BLANKS),
)
_BYTES_PER_BATCH = 8 << 20
_MAX_COUNT_BUFFER_BYTES = 32 << 20
_INPUT_BYTES_PER_BUCKET = 4 << 20
_BITS_PER_PHRASE = 32
_MOST_BITS = 1 << 28
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


class _EncodedWords:
    """The flattened words of a batch of texts, dictionary-encoded as indices into ``spellings`` and ``langs``."""

    def __init__(self, texts: pa.Table):
        data, offsets = to_byte_arrays(
            pc.binary_join_element_wise(
                texts["text"].cast("string").combine_chunks(), "", "."
            )
        )
        normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
        data = np.frombuffer(normalized, np.uint8)
        is_break = data == ord(".")
        boundaries = np.flatnonzero(
            np.diff(is_break | (data == ord(" ")), prepend=True)
        )
        starts = boundaries[::2]
        word_offsets = np.append(
            0, np.cumsum(boundaries[1::2] - boundaries[::2])
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(normalized.translate(None, b". ")),
        ]
        words = pa.Array.from_buffers(
            pa.string(), len(starts), buffers
        ).dictionary_encode()
        langs = texts["lang"].cast("string").combine_chunks().dictionary_encode()

        self.spellings = words.dictionary
        self.langs = langs.dictionary
        self.lang_hashes = mix(
            np.array(
                [zlib.crc32(lang.encode()) for lang in self.langs.to_pylist()],
                np.uint64,
            )
        )
        self.spelling_ids = words.indices.to_numpy()
        self.lang_ids = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
        )
        # True where a word and the next are in the same segment.
        self.runs_on = np.ones(len(starts) + 1, bool)
        self.runs_on[np.searchsorted(starts, np.flatnonzero(is_break)) - 1] = False

    def phrases(
        self, max_words: int, screens: list["_Screen"]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, hashes) for the phrases that pass ``screens`` along with all their sub-phrases."""
        word_hashes = _hash_strings(self.spellings).take(self.spelling_ids)
        starts = np.arange(len(word_hashes))
        hashes = self.lang_hashes.take(self.lang_ids)
        for length in range(1, max_words + 1):
            hashes = mix(hashes + word_hashes.take(starts + (length - 1)))
            for screen in screens:
                if length in screen.lengths:
                    passing = np.flatnonzero(screen.passes(hashes))
                    starts = starts.take(passing)
                    hashes = hashes.take(passing)
            yield length, starts, hashes
            # An (n+1)-gram is a candidate only if two n-grams start at adjacent words of the same segment.
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & self.runs_on.take(starts[:-1])
            )
            starts = starts.take(extendable)
            hashes = hashes.take(extendable)


@dataclass(frozen=True)
class _Screen:
    """A single-hash Bloom filter of the frequent phrases of the given ``lengths``."""

    lengths: range
    bitmap: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes & np.uint64(8 * len(self.bitmap) - 1)).view(np.int64)
        return (
            self.bitmap.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


def count_phrases(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns a staged table of ``lang``, ``phrase`` and ``count``. ASCII letters are lower-cased, texts are split into
    segments at ``.,;:!?`` and line breaks, and segments into words at spaces and tabs. Overlapping occurrences are
    all counted. The empty phrase holds the total word count of its language.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        make_valid_utf8(coalesce("lang", lit("und"))).alias("lang"),
        sanitize_text("text"),
    )
    screens = []
    for lengths in filter(
        None, (range(1, min(max_words, 2) + 1), range(3, max_words + 1))
    ):
        screens.append(_run_screening_pass(texts, lengths, min_count, screens))
    broadcast_screens = docs.sparkSession.sparkContext.broadcast(screens)
    n_buckets = _choose_bucket_count(texts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            _count_phrases_exactly(
                _EncodedWords(chunk), max_words, broadcast_screens.value
            )
            for chunk in coalesce_batches(batches, _BYTES_PER_BATCH)
        )
        # Map-side combine: a frequent phrase appears in most of a task's chunks, so sum its counts before the shuffle.
        for partial_counts in map(
            _sum_counts,
            coalesce_batches(chain.from_iterable(counts), _MAX_COUNT_BUFFER_BYTES),
        ):
            partial_counts = partial_counts.sort_by("hash")
            buckets, slices = _get_bucket_slices(
                partial_counts["hash"].to_numpy(), n_buckets
            )
            packed = [
                partial_counts[rows]
                .drop_columns("hash")
                .combine_chunks()
                .to_batches()[0]
                .serialize()
                for rows in slices
            ]
            yield pa.record_batch(
                [buckets, pa.array(map(bytes, packed), pa.binary())],
                ["bucket", "counts"],
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = (
            pa.ipc.read_record_batch(payload.as_buffer(), _COUNTS_SCHEMA)
            for payload in bucket["counts"]
        )
        return _sum_counts(pa.Table.from_batches(partial_counts)).filter(
            pc.field("count") >= min_count
        )

    buckets = texts.mapInArrow(count_partition, "bucket long, counts binary").groupBy(
        "bucket"
    )
    return stage(
        buckets.applyInArrow(merge_counts, "lang string, phrase string, count long")
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    keys = [name for name in counts.column_names if name != "count"]
    return (
        counts.group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
    )


def _choose_bucket_count(texts: DataFrame) -> int:
    """Choose enough hash buckets for each to fit in a task's memory. Counts are shuffled as packed arrays per bucket."""
    return min(
        max(
            get_shuffle_partitions(texts.sparkSession),
            estimate_size_bytes(texts) // _INPUT_BYTES_PER_BUCKET,
        ),
        1 << 30,
    )


def _get_bucket_slices(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, list[slice]]:
    """Return the distinct bucket ids of the sorted ``hashes`` and the slice that each bucket covers."""
    buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[starts], [
        slice(*bounds) for bounds in pairwise([*starts.tolist(), len(hashes)])
    ]


def _run_screening_pass(
    texts: DataFrame, lengths: range, min_count: int, earlier: list[_Screen]
) -> _Screen:
    """Build the screen for phrases of ``lengths``. Tasks pre-aggregate counts and shuffle only 32 bits of each hash."""
    broadcast_screens = texts.sparkSession.sparkContext.broadcast(list(earlier))
    n_buckets = _choose_bucket_count(texts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _BYTES_PER_BATCH):
            candidates = _EncodedWords(chunk).phrases(
                lengths[-1], broadcast_screens.value
            )
            hashes = np.concatenate(
                [hashes for length, _, hashes in candidates if length in lengths]
            )
            hashes, counts = np.unique(hashes, return_counts=True)
            buckets, slices = _get_bucket_slices(hashes, n_buckets)
            columns = hashes.astype(np.uint32), np.minimum(counts, min_count).astype(
                np.min_scalar_type(min_count)
            )
            packed = (
                pa.array([column[rows].tobytes() for rows in slices], pa.binary())
                for column in columns
            )
            yield pa.record_batch([buckets, *packed], ["bucket", "hashes", "counts"])

    def find_frequent_hashes(bucket: pa.Table) -> pa.Table:
        hashes, counts = (
            to_byte_arrays(bucket[name].combine_chunks()).values
            for name in ("hashes", "counts")
        )
        pairs = np.sort(
            hashes.view(np.uint32).astype(np.uint64) << 32
            | counts.view(np.min_scalar_type(min_count))
        )
        hashes = (pairs >> 32).view(np.int64)
        run_ends = np.flatnonzero(np.diff(hashes, append=-1))
        totals = np.diff(
            np.cumsum(pairs & 0xFFFFFFFF, dtype=np.int64)[run_ends], prepend=0
        )
        return pa.table({"hash": hashes[run_ends[totals >= min_count]]})

    buckets = texts.mapInArrow(
        count_partition, "bucket long, hashes binary, counts binary"
    ).groupBy("bucket")
    frequent_hashes, metrics = stage_with_metrics(
        buckets.applyInArrow(find_frequent_hashes, "hash long"), n=count("*")
    )
    n_bits = min(64 << (_BITS_PER_PHRASE * metrics["n"] // 64).bit_length(), _MOST_BITS)
    bitmap_words = frequent_hashes.groupBy(expr(f"hash % {n_bits} DIV 64 AS word"))
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(hash % 64))) AS bits")
    ).toArrow()
    release_staged(frequent_hashes)
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return _Screen(lengths, bitmap.view(np.uint8))


def _count_phrases_exactly(
    words: _EncodedWords, max_words: int, screens: list[_Screen]
) -> Iterator[pa.RecordBatch]:
    """Count phrases by sorting on a collision-free key made of the prefix id and the last word's id."""
    column_names = [*_COUNTS_SCHEMA.names, "hash"]
    words_per_lang = np.bincount(words.lang_ids, minlength=len(words.langs))
    yield pa.record_batch(
        [
            words.langs,
            pa.repeat("", len(words_per_lang)),
            words_per_lang,
            words.lang_hashes,
        ],
        column_names,
    )
    prefix_ids = words.lang_ids.astype(np.int64)
    for length, starts, hashes in words.phrases(max_words, screens):
        keys = (
            prefix_ids[starts] * len(words.spellings)
            + words.spelling_ids[starts + (length - 1)]
        )
        _, phrase_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        prefix_ids[starts] = phrase_ids
        representatives = np.empty(len(counts), np.int64)
        representatives[phrase_ids] = np.arange(len(starts))
        phrase_words = (
            words.spellings.take(words.spelling_ids[starts[representatives] + offset])
            for offset in range(length)
        )
        langs = words.langs.take(words.lang_ids[starts[representatives]])
        yield pa.record_batch(
            [
                langs,
                pc.binary_join_element_wise(*phrase_words, " "),
                counts,
                hashes[representatives],
            ],
            column_names,
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings must be non-empty."""
    byte_arrays = to_byte_arrays(strings)
    positions = (
        np.arange(len(byte_arrays.values)) - byte_arrays.offsets[byte_arrays.owners]
    )
    byte_hashes = mix((positions << 8 | byte_arrays.values).view(np.uint64))
    return np.add.reduceat(byte_hashes, byte_arrays.offsets[:-1])
