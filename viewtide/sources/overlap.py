"""Run independent writes concurrently to keep cores busy during query planning and straggler tasks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

First = TypeVar("First")
Second = TypeVar("Second")


def run_concurrently(
    spark: SparkSession, first_fn: Callable[[], First], second_fn: Callable[[], Second]
) -> tuple[First, Second]:
    """Run two callables concurrently in the caller's session, job group and scratch scope, and return both results.

    Exceptions propagate only after both have finished, so no write is still running when the caller cleans up or
    retries. If both fail, the exception from ``first_fn`` is raised.
    """

    @inheritable_thread_target(spark)
    def run_in_session() -> Second:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return second_fn()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, run_in_session)
        return first_fn(), future.result()
