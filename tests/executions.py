"""Capture the job count and physical plans that Spark executes within a ``with`` block."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from viewtide.session import overridden


@dataclass
class ExecutionSummary:
    """The number of jobs and the final physical plan of each query."""

    n_jobs: int = 0
    plans: list[str] = field(default_factory=list)

    def scans(self, path_substring: str) -> list[str]:
        return [
            line
            for plan in self.plans
            for line in plan.splitlines()
            if "FileScan" in line and path_substring in line
        ]

    def shuffles_rows_of(self, path_substring: str, scan: str = "FileScan") -> bool:
        """Return whether a scan of a matching path feeds a shuffle before any join or aggregate reduces its rows."""
        for plan in self.plans:
            ancestors = []
            for line in plan.splitlines():
                depth = re.match(r"[ :+|-]*", line).end()
                ancestors = [
                    (node_depth, node)
                    for node_depth, node in ancestors
                    if node_depth < depth
                ] + [(depth, line[depth:])]
                operators = [
                    node
                    for _, node in ancestors
                    if re.search(r"Exchange |Join |Aggregate\(", node)
                ]
                if (
                    scan in line
                    and path_substring in line
                    and operators
                    and operators[-1].startswith("Exchange")
                ):
                    return True
        return False


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionSummary]:
    context = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    summary = ExecutionSummary()
    first_job_id = context.dagScheduler().numTotalJobs()
    first_execution_id = get_latest_execution_id() + 1
    with overridden(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "10000",
        },
    ):
        yield summary
    summary.n_jobs = context.dagScheduler().numTotalJobs() - first_job_id
    for execution_id in range(first_execution_id, get_latest_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            summary.plans.append(
                execution.get()
                .physicalPlanDescription()
                .partition("== Initial Plan ==")[0]
            )
