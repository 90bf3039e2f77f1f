"""Exact duplicate detection that avoids shuffling most unique texts.

Each text increments a few counters in a counting Bloom filter (Fan et al., 2000). A text with any counter below 2 is
guaranteed to be unique, so only the remaining candidates are shuffled and compared in full. All counters for a text
fall in one block, which lets the filter be stored as a table of blocks that scales with the corpus: each task builds
a partial sketch, and an aggregation sums the sketches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from viewtide.llm.sieve import split_by_bitmap_filter
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage

_SLOT_BITS = 6
_COUNTERS_PER_BLOCK = 1 << _SLOT_BITS
_NUM_PROBES = 4


def text_digest() -> Column:
    """Return the 64-bit hash of ``text`` used as the Bloom filter key. Null is treated as an empty string."""
    return xxhash64(coalesce("text", lit(""))).alias("digest")


def find_duplicate_candidates(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return each distinct duplicated ``digest``, plus false positives, using a filter of about ``n_counters`` counters."""
    block = pmod(
        "digest", lit(n_counters // _COUNTERS_PER_BLOCK + 1).cast("long")
    ).alias("block")
    probe_hashes = (
        shiftright(F.hash("digest"), _SLOT_BITS * probe) for probe in range(_NUM_PROBES)
    )
    slots = [
        probe_hash.bitwiseAND(_COUNTERS_PER_BLOCK - 1) for probe_hash in probe_hashes
    ]
    increments = digests.select(
        block, explode(array_distinct(array(*slots))).alias("slot")
    )
    counters = increments.groupBy("block", "slot").count()
    collision_masks = stage(
        counters.filter("count > 1")
        .groupBy("block")
        .agg(bit_or(_bit_mask(col("slot"))).alias("crowded"))
    )

    probe_mask = reduce(Column.bitwiseOR, map(_bit_mask, slots))
    probed = join_dimension(digests.select("digest", block), collision_masks, ["block"])
    return (
        probed.filter(col("crowded").bitwiseAND(probe_mask) == probe_mask)
        .select("digest")
        .distinct()
    )


def with_duplicate_flag(rows: DataFrame, docs: DataFrame, n_counters: int) -> DataFrame:
    """Add ``is_repeat``, which is true if ``docs`` has a document with identical text and a smaller id.

    ``rows`` must be a materialized table with the ``doc_id`` and ``text_digest`` of every row in ``docs``. A null id is
    neither smaller nor greater than any other id. ``n_counters`` does not affect the result, only how many unique
    texts are shuffled as false positives.
    """
    texts = docs.select(
        "doc_id", text_digest(), coalesce("text", lit("")).alias("text")
    )
    candidates, _ = split_by_bitmap_filter(
        texts, stage(find_duplicate_candidates(rows, n_counters)), "digest"
    )
    groups = candidates.groupBy("digest", "text").agg(F.min("doc_id").alias("first"))
    # On a hash collision, each distinct text keeps its own first id.
    first_ids = stage(
        groups.groupBy("digest").agg(collect_list("first").alias("firsts"))
    )
    is_duplicate = coalesce(~array_contains("firsts", col("doc_id")), lit(False))
    return (
        join_dimension(rows, first_ids, ["digest"], "left")
        .withColumn("is_repeat", is_duplicate)
        .drop("firsts")
    )


def _bit_mask(slot: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), slot)
