"""Tests for running two steps concurrently."""

import time
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import count

from viewtide.sources.overlap import run_concurrently
from viewtide.sources.scratch import new_scratch_path, scratch_scope, stage_with_metrics


def test_steps_run_concurrently_with_separate_metrics(spark):
    barrier = Barrier(2, timeout=60)

    def stage_and_count(n_rows: int) -> int:
        barrier.wait()
        return stage_with_metrics(spark.range(n_rows), n=count("*"))[1]["n"]

    assert run_concurrently(
        spark, lambda: stage_and_count(3), lambda: stage_and_count(5)
    ) == (3, 5)


def test_steps_inherit_job_group_and_scratch_scope(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"

    def get_job_group_and_scratch_dir() -> tuple[str, Path]:
        return (
            sc.getLocalProperty(job_group_key),
            Path(new_scratch_path(spark, "any")).parent,
        )

    sc.setLocalProperty(job_group_key, "nightly")
    try:
        with scratch_scope(spark):
            first, second = run_concurrently(
                spark, get_job_group_and_scratch_dir, get_job_group_and_scratch_dir
            )
    finally:
        sc.setLocalProperty(job_group_key, None)
    assert first == second and first[0] == "nightly"
    assert not first[1].exists()


@pytest.mark.parametrize("order", [list, reversed])
def test_error_is_raised_after_other_step_completes(spark, order):
    completed = []

    def failing_step() -> None:
        raise ConnectionError("the cluster went away")

    def slow_step() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ConnectionError):
        run_concurrently(spark, *order([failing_step, slow_step]))
    assert completed
