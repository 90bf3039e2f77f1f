"""Row deduplication, ranking and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from viewtide.functions import ColumnOrName

_NUM_SALT_BUCKETS = 1024


def dedupe_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row according to ``order_by``. Nulls sort first."""
    return _dedupe_by_order(df, key, order_by, min_by)


def dedupe_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row according to ``order_by``. Nulls sort first."""
    return _dedupe_by_order(df, key, order_by, max_by)


def _dedupe_by_order(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName], agg_func
) -> DataFrame:
    # Map-side aggregation reduces a hot key to one row per task before the shuffle.
    values = struct(*(name for name in df.columns if name not in key))
    deduped = df.groupBy(*key).agg(agg_func(values, struct(*order_by)).alias("_values"))
    return deduped.select(*key, "_values.*").select(*df.columns)


def dedupe_salt() -> Column:
    """Return a ``lane`` salt for a file stream. Hashing file path and row index spreads duplicates and is retry-safe."""
    return pmod(
        xxhash64("_metadata.file_path", "_metadata.row_index"), lit(_NUM_SALT_BUCKETS)
    ).alias("lane")


def dedupe_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a stream salted with ``dedupe_salt``. Deduplication state never expires.

    Streaming deduplication has no map-side step. Deduplicating within each salt bucket first spreads a hot
    key across tasks, so at most one of its rows per bucket reaches the task that owns the key.
    """
    return stream.dropDuplicates([*key, "lane"]).drop("lane").dropDuplicates(list(key))


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines an ordinary column's expression into each filter on it, which doubles the
    cost of parsing a large table. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
