"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from viewtide.session import is_local
from viewtide.sources.files import TemporaryFolder
from viewtide.sources.observed import write_with_metrics
from viewtide.sources.outputs import write_table

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_staged_locations: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temp folder."""
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_get_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. Downstream steps also get column pruning and
    accurate size statistics, which Spark uses to decide whether to broadcast the table.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    staged_df = write_table(rows, path)
    _staged_locations[staged_df] = (
        _get_current_folder(rows.sparkSession),
        path.rpartition("/")[2],
    )
    return staged_df


def stage_with_metrics(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute ``aggregates`` in the same pass."""
    return write_with_metrics(rows, stage, **aggregates)


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. Loops should call this after staging the next one."""
    for df in staged_dfs:
        folder, name = _staged_locations.pop(df)
        folder.remove_entry(name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Run a block with its own scratch folder, deleted on exit. Each streaming micro-batch needs such a scope."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(
        spark, get_checkpoint_folder(spark)
    )


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
