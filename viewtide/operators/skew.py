"""Data skew handling: hot key detection, salted joins and partitioning helpers."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewtide.session import overridden, get_shuffle_partitions

_SHARDS_PER_PARTITION = 4
_SKETCH_SIZE_RANGE = range(1 << 13, 1_000_001)
_SMALL_SPLIT_BYTES = 16 << 20
_ORDER_PRESERVING_NODES = {"LogicalRelation", "Project", "Filter", "Generate", "Union"}


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a key, with the number of shards each needs to balance the load.

    These only affect partitioning, so an inaccurate estimate never changes a result.
    """

    key: Sequence[str]
    shards_by_hash: dict[int, int]
    most_rows: int

    def __bool__(self) -> bool:
        return bool(self.shards_by_hash)

    @cached_property
    def is_hot(self) -> Column:
        # A SQL string passes thousands of keys in a single JVM call instead of one call per key.
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.shards_by_hash)
        return (
            expr(f"xxhash64({', '.join(self.key)}) IN ({hashes})")
            if self
            else lit(False)
        )

    def deal(self, facts: DataFrame) -> DataFrame:
        """Add a ``_shard`` salt that assigns each row to one of its key's shards, or 0 if the key is not hot."""
        # Salting by row position spreads even exact duplicates, but must be deterministic across task retries.
        # File scans have a stable row order. After a shuffle, hot key rows must be sorted first.
        if not _is_plain_scan(facts._jdf.queryExecution().analyzed()):
            facts = facts.sortWithinPartitions(
                when(self.is_hot, xxhash64(*facts.columns))
            )
        shard = pmod(F.hash(monotonically_increasing_id()), self._shard_count)
        return facts.withColumn("_shard", when(self.is_hot, shard).otherwise(0))

    def repeat(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row for every ``_shard`` of its key."""
        return dimension.withColumn(
            "_shard", explode(sequence(lit(0), self._shard_count - 1))
        )

    @cached_property
    def _shard_count(self) -> Column:
        counts = expr(
            f"map({', '.join(f'{key_hash}L, {n}' for key_hash, n in self.shards_by_hash.items())})"
        )
        return (
            when(self.is_hot, counts[xxhash64(*self.key)]).otherwise(1)
            if self
            else lit(1)
        )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find keys too large for one shard in a single scan, using a top-k sketch sized by the partition count."""
    n_shards = _total_shard_count(df)
    sketch_size = min(max(16 * n_shards, _SKETCH_SIZE_RANGE[0]), _SKETCH_SIZE_RANGE[-1])
    sketch = call_function(
        "approx_top_k",
        xxhash64(*key),
        lit(min(n_shards, sketch_size)),
        lit(sketch_size),
    )
    top_key_counts, total_rows = coalesce_for_sketch(df).agg(sketch, count("*")).first()
    return _select_hot_keys(key, top_key_counts, total_rows / n_shards)


def find_hot_keys_from_counts(
    counts: DataFrame, key: Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys from stored per-key row counts in ``count_col``, avoiding a scan of the source data."""
    n_shards = _total_shard_count(counts)
    top_key_counts = (
        counts.select(xxhash64(*key), count_col).orderBy(desc(count_col)).take(n_shards)
    )
    return _select_hot_keys(
        key, top_key_counts, (counts.agg(F.sum(count_col)).first()[0] or 0) / n_shards
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    If the dimension is within the session's broadcast threshold, Spark is left to broadcast it; otherwise
    hot keys are salted. ``census`` has the same key distribution as ``facts`` but is cheaper to scan.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, list(on), how)
    return salted_join(
        facts, dimension, find_hot_keys(facts if census is None else census, on), how
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.key``, salting each hot key to spread its fact rows across shards."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted {how} join would return the repeated dimension rows"
        )
    if facts.select(*hot_keys.key).dtypes != dimension.select(*hot_keys.key).dtypes:
        raise TypeError(
            f"{hot_keys.key} must have the same types on both sides, or their hashes would differ"
        )
    if not hot_keys:
        return facts.join(dimension, list(hot_keys.key), how)
    return (
        hot_keys.deal(facts)
        .join(hot_keys.repeat(dimension), [*hot_keys.key, "_shard"], how)
        .drop("_shard")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input by ``key`` so expensive per-row work uses all cores. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *key)
        if estimate_size_bytes(df) < cores * _SMALL_SPLIT_BYTES
        else df
    )


@contextmanager
def held_by_key(
    table: DataFrame,
    key: Sequence[str],
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[DataFrame]:
    """Cache a stored ``table``, partitioned by ``key``, for repeated joins in a loop.

    Within the context, these joins shuffle only the other side. ``arrange`` may group or sort by the key before caching.
    Shuffle partitions are sized from the table. AQE is disabled, as it would replan all later steps after each shuffle.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_partitions = cores * (
        estimate_size_bytes(table) // (cores * _SMALL_SPLIT_BYTES) + 1
    )
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_partitions),
        },
    ):
        cached = arrange(table.repartition(*key)).persist()
        try:
            yield cached
        finally:
            cached.unpersist()


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce partitions so that the number of sketches to merge does not grow with the data."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def _total_shard_count(df: DataFrame) -> int:
    """Return the total number of shards, which is also an upper bound on the number of hot keys."""
    return get_shuffle_partitions(df.sparkSession) * _SHARDS_PER_PARTITION


def _select_hot_keys(
    key: Sequence[str], top_key_counts: Sequence[tuple[int, int]], rows_per_shard: float
) -> HotKeys:
    rows_per_shard = max(rows_per_shard, 1)
    shards_by_hash = {
        key_hash: math.ceil(n / rows_per_shard)
        for key_hash, n in top_key_counts
        if n > rows_per_shard
    }
    return HotKeys(
        key, shards_by_hash, most_rows=max((n for _, n in top_key_counts), default=0)
    )


def _is_plain_scan(plan) -> bool:
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        map(_is_plain_scan, children)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
