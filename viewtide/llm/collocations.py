"""Collocation mining: find frequent phrases whose parts co-occur far more often than expected by chance.

A phrase is scored at its lowest-scoring split, which requires the counts of all its prefixes and suffixes. These are
computed with the stream layout of Heafield et al. (ACL 2013). When sorted by words, each phrase comes after its
prefixes and before its extensions; sorting by reversed words does the same for suffixes. A single pass over each
stream, with one cursor per phrase length, attaches these counts, and a sort-merge join combines the two streams. No
hash lookups are needed, and a task tracks at most one phrase of each length.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    arrow_udf,
    call_function,
    col,
    concat_ws,
    desc,
    element_at,
    explode_outer,
    greatest,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from viewtide.llm.phrase_counts import count_phrases
from viewtide.operators.rows import top_k
from viewtide.session import get_shuffle_partitions

_SAMPLES_PER_BLOCK = 32
_MAX_BOUNDARY_LENGTH = 128
_ROWS_PER_BATCH = 10_000
_PREFIX_COUNTS_SCHEMA = pa.schema(
    {"key": pa.string(), "counts": pa.list_(pa.int64()), "extension": pa.int64()}
)


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of 2 to ``max_words`` words whose count ``a`` is at least ``min_count``.

    For a two-way split, ``l`` and ``r`` are the counts of the parts and ``n`` is the language's total word count.
    ``score`` is the minimum over all splits of floor(1000 a n / (l r)), computed exactly; ties go to the first split.
    A phrase is dropped if a longer candidate containing it has at least ``subsumed_percent`` percent of its count.

    Tokenization follows ``count_phrases``. A null language becomes 'und', and null or empty text has no words.
    Duplicate rows are each counted, empty input gives empty output, and other columns are ignored. Each text is
    processed by a single task, so task memory grows with the longest text.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a collocation has at least two words and occurs at least once"
        )
    phrases = with_part_counts(count_phrases(docs, min_count, max_words)).filter(
        size("lefts") > 2
    )
    phrases = phrases.withColumns(
        {"a": element_at("lefts", -1), "n": element_at("lefts", 1)}
    )
    # Checking one-word extensions is enough: any longer candidate contains one that is at least as frequent.
    max_extension_count = greatest("left_extension", "right_extension")
    is_subsumed = (max_extension_count > 0) & (
        100 * _to_decimal(max_extension_count)
        >= subsumed_percent * _to_decimal(col("a"))
    )

    def score_split(k: Column) -> Column:
        left = element_at("lefts", k + 1)
        right = element_at("rights", -k - 1)
        score = call_function(
            "div",
            1000 * _to_decimal(col("a")) * _to_decimal(col("n")),
            _to_decimal(left) * _to_decimal(right),
        )
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    min_split = array_min(transform(sequence(lit(1), size("lefts") - 2), score_split))
    scored = phrases.filter(~is_subsumed).withColumn("cut", min_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language by score, then count, then phrase in byte order, with a 1-based ``rank``."""
    sort_order = [desc("score"), desc("a"), "phrase"]
    # Spark only applies a rank limit before the shuffle for small k, so take the top k per salt bucket first.
    salted = collocations.withColumn(
        "lane",
        pmod(F.hash("phrase"), get_shuffle_partitions(collocations.sparkSession)),
    )
    ranked = top_k(
        top_k(salted, ["lang", "lane"], sort_order, k, "rank"),
        ["lang"],
        sort_order,
        k,
        "rank",
    )
    return ranked.select(
        "lang", col("rank").cast("long"), *collocations.drop("lang").columns
    )


def with_part_counts(counts: DataFrame) -> DataFrame:
    """Return prefix, suffix and extension counts per ``lang`` and ``phrase``. ``counts`` must include all subphrases.

    ``lefts[k]`` and ``rights[k]`` are the counts of the first and last k words, for k from 0 to the phrase length.
    ``left_extension`` and ``right_extension`` are the highest counts of a one-word extension, or 0 if there is none.
    """
    prefix_counts = _compute_prefix_counts(counts, from_end=False).toDF(
        "lang", "phrase", "lefts", "right_extension"
    )
    suffix_counts = _compute_prefix_counts(counts, from_end=True).toDF(
        "lang", "phrase", "rights", "left_extension"
    )
    return prefix_counts.join(suffix_counts.hint("merge"), ["lang", "phrase"])


def _compute_prefix_counts(counts: DataFrame, from_end: bool) -> DataFrame:
    """Range-partition the counts into similarly sized sorted blocks, regardless of first-word skew, and scan each."""

    def order_words(words: Column) -> Column:
        words = array_remove(words, "")
        return reverse(words) if from_end else words

    # A space follows the language and each word, so a phrase's key starts with the key of each of its prefixes.
    key = concat_ws(" ", F.hex("lang"), order_words(split("phrase", " ")), lit(""))
    keyed = counts.select(key.alias("key"), "count")
    n_partitions = get_shuffle_partitions(counts.sparkSession)
    boundaries = _sample_range_boundaries(keyed, 4 * n_partitions)

    @arrow_udf("array<int>")
    def assign_blocks(keys: pa.Array) -> pa.Array:
        return pa.array(
            [_get_blocks_for_key(key, boundaries) for key in keys.to_pylist()],
            pa.list_(pa.int32()),
        )

    with_blocks = keyed.withColumn("block", explode_outer(assign_blocks("key")))
    sorted_blocks = with_blocks.repartition(n_partitions, "block").sortWithinPartitions(
        "block", "key"
    )
    prefix_counts = sorted_blocks.mapInArrow(
        _scan_partition, "key string, counts array<long>, extension long"
    )
    key_parts = split("key", " ")
    phrase = concat_ws(" ", order_words(F.slice(key_parts, 2, size(key_parts))))
    by_phrase = prefix_counts.groupBy(
        unhex(key_parts[0]).cast("string").alias("lang"), phrase.alias("phrase")
    )
    return by_phrase.agg(F.max("counts"), F.max("extension"))


def _sample_range_boundaries(keyed: DataFrame, n_blocks: int) -> list[str]:
    """Sample keys to use as range boundaries. They only affect which task processes a phrase, not the result."""
    hashed = keyed.select(
        xxhash64("key").alias("draw"), substring("key", 1, _MAX_BOUNDARY_LENGTH)
    )
    sample = sorted(
        key for _, key in hashed.orderBy("draw").take(_SAMPLES_PER_BLOCK * n_blocks)
    )
    return sample[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]


def _get_blocks_for_key(key: str, boundaries: list[str]) -> list[int]:
    """Return the block containing the key and any later blocks that may contain its extensions."""
    first = last = bisect_right(boundaries, key)
    while last < len(boundaries) and boundaries[last].startswith(key):
        last += 1
    return list(range(first, last + 1))


@dataclass(slots=True)
class _PhraseCursor:
    """Scan state for one phrase length: the current key, its prefix counts and its highest extension count so far."""

    key: str
    counts: list[int]
    extension: int = 0


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(["block", "key", "count"]).to_pydict().values())
    )
    cursors = _scan_sorted_phrases(rows)
    while chunk := list(islice(cursors, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [
                [getattr(cursor, name) for cursor in chunk]
                for name in _PREFIX_COUNTS_SCHEMA.names
            ],
            schema=_PREFIX_COUNTS_SCHEMA,
        )


def _scan_sorted_phrases(
    rows: Iterable[tuple[int, str, int]],
) -> Iterator[_PhraseCursor]:
    """Yield each phrase's cursor once the scan has passed all of its extensions in the block."""
    cursors, current_block = [], None
    for block, key, count in rows:
        while cursors and not (
            block == current_block and key.startswith(cursors[-1].key)
        ):
            yield cursors.pop()
        if cursors:
            cursors[-1].extension = max(cursors[-1].extension, count)
        cursors.append(
            _PhraseCursor(key, [*(cursors[-1].counts if cursors else ()), count])
        )
        current_block = block
    yield from cursors


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(19, 0)")
