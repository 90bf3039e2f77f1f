"""Aggregate metrics observed during a write, avoiding a separate Spark job."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

Result = TypeVar("Result")


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], Result], /, **aggregates: Column
) -> tuple[Result, dict]:
    """Call ``write_fn`` on ``rows`` and return its result with the ``aggregates`` of the rows written.

    The metrics are collected in the write tasks, where Spark counts a retried task only once.
    """
    observation = Observation()
    result = write_fn(
        rows.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return result, observation.get


def compute_metrics(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute ``aggregates`` over all rows in one stage, without a shuffle. Every column of ``rows`` is evaluated."""
    return write_with_metrics(
        rows, lambda df: df.write.format("noop").mode("append").save(), **aggregates
    )[1]
