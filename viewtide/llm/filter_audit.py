"""Audit how document filters interact: the documents and labelled examples each removes under every filter order.

A single pass assigns each document a bitmask of the filters it fails. Mask counts are additive across corpus
partitions and runs, so the metrics for every order can be derived from them without rescanning the documents.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
)

from viewtide.functions import ColumnOrName, as_column
from viewtide.llm.columns import WORD_PATTERN
from viewtide.llm.repeats import text_digest, with_duplicate_flag
from viewtide.operators.rows import with_column_evaluated_once
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage, stage_with_metrics

# Sentinel condition: a document fails if one with a smaller id has the same text, even if that one is filtered out.
DUPLICATE_FILTER = "repeats"
MAX_FILTERS = 7

Filters = Mapping[str, Column | str]


def get_standard_filters() -> Filters:
    """Return five common filters: short text, low word diversity, excess uppercase, special symbols and duplicates."""
    return {
        "A": size("words") < 200,
        "B": 100 * size(array_distinct("words")).cast("long")
        < 50 * size("words").cast("long"),
        "C": 100 * regexp_count("text", lit("[A-Z]")).cast("long")
        > 2 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
        "E": DUPLICATE_FILTER,
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters,
    partition_col: ColumnOrName = "source",
) -> DataFrame:
    """Count the documents' failure masks and build the filter order report from them."""
    return build_filter_order_report(
        count_failure_masks(docs, labels, filters, partition_col), list(filters)
    )


def count_failure_masks(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters,
    partition_col: ColumnOrName = "source",
    counters_per_text: int = 32,
) -> DataFrame:
    """Count all (``n``), ``good`` and ``toxic`` documents per ``part`` and failure ``mask`` (bit 0 is the first filter).

    A filter is either a failure condition over the full ``text`` and its ``words``, or ``DUPLICATE_FILTER``, which
    detects duplicates across all partitions. A null text or partition value is treated as an empty string, and a null
    condition as a pass. Duplicate rows are each counted, and empty input gives empty output. A document is good or
    toxic if any of its ``labels`` has ``quality`` or ``toxic`` equal to 1. Other columns are ignored. A task holds all
    the words of a text in memory at once.
    """
    texts = docs.select(
        "doc_id",
        coalesce(as_column(partition_col).cast("string"), lit("")).alias("part"),
        coalesce("text", lit("")).alias("text"),
    )
    conditions = {1 << i: condition for i, condition in enumerate(filters.values())}
    failure_bits = (
        when(condition, bit).otherwise(0)
        for bit, condition in conditions.items()
        if condition is not DUPLICATE_FILTER
    )
    tokenised = with_column_evaluated_once(
        texts, "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    flags = tokenised.select(
        "doc_id", "part", text_digest(), sum(failure_bits, lit(0)).alias("mask")
    )
    flags, metrics = stage_with_metrics(flags, n=count("*"))

    if duplicate_bits := sum(
        bit for bit, condition in conditions.items() if condition is DUPLICATE_FILTER
    ):
        flags = with_duplicate_flag(flags, texts, counters_per_text * metrics["n"])
        flags = flags.withColumn(
            "mask", col("mask") + when(col("is_repeat"), duplicate_bits).otherwise(0)
        )
    label_aggs = F.max(col("quality") == 1).alias("good"), F.max(
        col("toxic") == 1
    ).alias("toxic")
    return (
        join_dimension(
            flags, stage(labels.groupBy("doc_id").agg(*label_aggs)), ["doc_id"], "left"
        )
        .groupBy("part", "mask")
        .agg(
            count("*").alias("n"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def build_filter_order_report(
    mask_counts: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (a permutation of ``names``) and 1-based ``step``, including zeros.

    ``kept`` counts the documents remaining after the step and ``removed`` those dropped by it, of which ``good_lost``
    and ``toxic_lost`` are the labelled ones. ``redundant`` counts documents that fail the step's ``filter`` but were
    already removed, and ``unique_fails`` those that fail only this filter. ``shapley`` is the filter's removals summed
    over all orders, which equals its Shapley value times the number of orders.
    """
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(
            f"all orders can be listed for 1 to {MAX_FILTERS} filters, not for {len(names)}"
        )
    bits = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        {
            "filter_order": order,
            "step": i + 1,
            "bit": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    steps_schema = (
        "array<struct<filter_order: array<string>, step: int, bit: int, earlier: int>>"
    )
    fails_current, fails_earlier = (
        col("mask").bitwiseAND(col(name)) != 0 for name in ("bit", "earlier")
    )
    metrics = {
        "kept": (~fails_current & ~fails_earlier, "n"),
        "removed": (fails_current & ~fails_earlier, "n"),
        "redundant": (fails_current & fails_earlier, "n"),
        "unique_fails": (col("mask") == col("bit"), "n"),
        "good_lost": (fails_current & ~fails_earlier, "good"),
        "toxic_lost": (fails_current & ~fails_earlier, "toxic"),
    }
    return (
        mask_counts.select("*", inline(from_json(lit(json.dumps(steps)), steps_schema)))
        .groupBy("part", "filter_order", "step")
        .agg(
            *(
                F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
                for name, (condition, count_col) in metrics.items()
            )
        )
        .withColumn("filter", element_at("filter_order", col("step")))
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )
        .select("part", "filter_order", "step", *metrics, "shapley", "filter")
    )
