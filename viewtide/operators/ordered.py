"""Running aggregates over groups that are too large for one task.

A window function sends a whole group to one task. Here each group is split into blocks, which are
contiguous ranges of its sort order. Only one partial aggregate per block goes through the group-level
window. The result becomes a carry-in row for the next block, so the blocks can be processed in parallel.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log1p,
    signum,
    unix_micros,
    when,
    zeroifnull,
)

from viewtide.functions import ColumnOrName, as_column
from viewtide.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from viewtide.operators.rows import union_all
from viewtide.operators.skew import HotKeys
from viewtide.session import get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """An aggregate of ``value``. ``combine`` must also merge partial results, as ``F.sum``, ``F.max`` and ``F.min`` do."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def with_preceding_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    block: ColumnOrName,
    aggregates: dict[str, RunningAggregate],
    split: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group. They are null for the group's first row.

    ``order`` must be unique within a group, and ``block`` must be non-decreasing in that order. If ``split``
    is given, only its hot keys are split into blocks, and other groups cost no more than a plain window.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: aggregate.combine(name).over(window)
            for name, aggregate in aggregates.items()
        }

    rows = rows.withColumns(
        {name: as_column(aggregate.value) for name, aggregate in aggregates.items()}
    )
    if split is not None and not split:
        return rows.withColumns(build_window_exprs(by, order))

    is_split = lit(True) if split is None else split.is_hot
    rows = rows.withColumns(
        {"_block": when(is_split, as_column(block)), "_is_row": lit(True)}
    )
    carry_in_rows = (
        rows.filter(is_split)
        .groupBy(*by, "_block")
        .agg(
            *(
                aggregate.combine(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        .withColumns(build_window_exprs(by, ["_block"]) | {"_is_row": lit(False)})
    )
    return (
        union_all([rows, carry_in_rows])
        .withColumns(build_window_exprs([*by, "_block"], ["_is_row", *order]))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_timeline_aggregates(
    rows: DataFrame,
    hot_keys: HotKeys,
    timestamp_col: str,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Apply ``with_preceding_aggregates`` to time series grouped by ``hot_keys.key``, with one row per timestamp.

    Hot keys are split into one-hour blocks, or one-minute blocks for very large series. A block therefore never
    has more rows than there are microseconds in a minute, even if a whole series falls within one burst.
    """
    block_micros = (
        MICROS_PER_HOUR
        if hot_keys.most_rows <= MICROS_PER_MINUTE
        else MICROS_PER_MINUTE
    )
    return with_preceding_aggregates(
        rows,
        hot_keys.key,
        [timestamp_col],
        floor(unix_micros(timestamp_col) / block_micros),
        aggregates,
        split=hot_keys,
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    block: ColumnOrName,
) -> DataFrame:
    """Add a 1-based row number within each group, computed block by block as in ``with_preceding_aggregates``."""
    preceding_counts = with_preceding_aggregates(
        rows, by, order, block, {output_col: RunningAggregate(F.sum, lit(1))}
    )
    return preceding_counts.withColumn(output_col, zeroifnull(output_col) + 1)


def magnitude_block(value: ColumnOrName) -> Column:
    """Return a log-scale block number for counts. Values in the same block are within 0.1% of each other."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * 1000)


def with_quantile_blocks(
    rows: DataFrame, input_col: str, output_col: str, n_blocks: int | None = None
) -> DataFrame:
    """Add block numbers that split a numeric column into ranges with roughly equal row counts.

    This requires an extra scan, and suits values that are concentrated in a narrow range.
    """
    n_blocks = n_blocks or 4 * get_shuffle_partitions(rows.sparkSession)
    quantiles = rows.approxQuantile(
        input_col, [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    numeric_df = rows.withColumn("_number", col(input_col).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_number", outputCol=output_col)
        .transform(numeric_df)
        .drop("_number")
    )
