"""Exact quantiles without collecting a group's values in a single task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module first
counts values per block to find the few blocks that contain the target ranks, then sorts only
those blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from viewtide.functions import ColumnOrName, as_column
from viewtide.operators.ordered import magnitude_block


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    weight: str | None = None,
    block: ColumnOrName | None = None,
) -> DataFrame:
    """Return linearly interpolated quantiles with columns ``by``, ``percent``, ``quantile`` and ``row_count``.

    Each row is counted ``weight`` times. Null values are ignored, and all-null groups are omitted.
    ``block`` must be non-decreasing in the value; the default is suitable for counts.
    ``df`` is read twice, so stage it first if it is expensive to compute.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        # Wrap the grouping columns in a struct to make the join key null-safe.
        struct(lit(0).alias("_all"), *by).alias("group"),
        (magnitude_block(value_col) if block is None else as_column(block)).alias(
            "block"
        ),
        col(value_col).alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    target_blocks = (
        _sum_weights(values, "group", "block")
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn(
            "row_count", F.sum("weight").over(Window.partitionBy("group", "percent"))
        )
        .withColumn("first_rank", _preceding_weight(["group", "percent"], "block"))
        .filter(_contains_rank(_lower_rank()) | _contains_rank(_lower_rank() + 1))
        .drop("weight")
    )
    ranked = (
        _sum_weights(values, "group", "block", "value")
        .join(target_blocks, ["group", "block"])
        .withColumn(
            "first_rank",
            col("first_rank")
            + _preceding_weight(["group", "block", "percent"], "value"),
        )
    )
    lower = F.max(when(_contains_rank(_lower_rank()), col("value"))).cast("double")
    upper = F.max(when(_contains_rank(_lower_rank() + 1), col("value"))).cast("double")
    quantile = (
        lower
        + (coalesce(upper, lower) - lower) * (_position_in_hundredths() % 100) / 100
    )
    return (
        ranked.groupBy("group", "percent", "row_count")
        .agg(quantile.alias("quantile"))
        .select(*(f"group.{name}" for name in by), "percent", "quantile", "row_count")
    )


def exact_median(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    output_col: str,
    block: ColumnOrName | None = None,
) -> DataFrame:
    """Return each group's median as ``output_col``, averaging the two middle values for an even count."""
    return exact_quantiles(df, value_col, [50], by, block=block).select(
        *by, col("quantile").alias(output_col)
    )


def _sum_weights(values: DataFrame, *key: str) -> DataFrame:
    return values.groupBy(*key).agg(F.sum("weight").alias("weight"))


def _preceding_weight(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("weight").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("weight")


def _position_in_hundredths() -> Column:
    """Return the quantile's zero-based position, scaled by 100 to avoid floating-point error."""
    return (col("row_count") - 1) * col("percent")


def _lower_rank() -> Column:
    return call_function("div", _position_in_hundredths(), lit(100))


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("first_rank"), col("first_rank") + col("weight") - 1)
