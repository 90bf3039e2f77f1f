"""Output writers. Only the ``replace_`` functions replace the output of a previous run.

Full replacements are versioned: each run writes a new folder under ``<path>/_versions`` and then publishes a small
numbered pointer to it under ``<path>/_published``. Readers follow the latest pointer. Data is never renamed or
deleted, so an interrupted run always leaves a complete output, and in-flight reads can always finish.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources import files
from viewtide.sources.manifests import read_latest_entry, publish_entry, read_entry

# Entries created by a Spark write: part files, partition folders and Spark's own markers.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)
_PUBLISHED_OUTPUT_PATTERN = re.compile("_versions|_published")


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist, and return a DataFrame over the written files."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Publish ``rows`` as Parquet, replacing any previous output, and return a DataFrame over the written files."""
    with _publish_version(rows.sparkSession, path) as version_folder:
        return write_table(rows, version_folder, **options)


def replace_partitions(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    _validate_output_path(rows.sparkSession, path, _SPARK_OUTPUT_PATTERN)
    # Rebalancing keeps the file count per partition low while splitting partitions that are too large for one task.
    writer = rows.hint("rebalance", by).write.partitionBy(by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_text(df: DataFrame, path: str) -> None:
    """Publish a single-column DataFrame as newline-terminated UTF-8 text, replacing any previous output."""
    with _publish_version(df.sparkSession, path) as version_folder:
        df.write.text(version_folder, lineSep="\n")


def published(spark: SparkSession, path: str) -> str:
    """Return the folder containing the current output of ``replace_table`` or ``replace_text`` at ``path``."""
    _, pointer = read_latest_entry(spark, f"{path}/_published")
    if not pointer:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return f"{path}/{pointer['folder']}"


def roll_back(spark: SparkSession, path: str) -> str:
    """Republish the output that the current version replaced, and return its folder."""
    version, pointer = read_latest_entry(spark, f"{path}/_published")
    if not pointer or not pointer["replaces"]:
        raise FileNotFoundError(f"{path} has no earlier output")
    publish_entry(
        spark,
        f"{path}/_published",
        version + 1,
        read_entry(spark, f"{path}/_published", pointer["replaces"]),
    )
    return published(spark, path)


@contextmanager
def _publish_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder and publish it on success. If two runs overlap, the second to publish fails."""
    _validate_output_path(spark, path, _PUBLISHED_OUTPUT_PATTERN)
    version, _ = read_latest_entry(spark, f"{path}/_published")
    version_folder = f"_versions/{version + 1:010d}-{uuid.uuid4().hex}"
    yield f"{path}/{version_folder}"
    publish_entry(
        spark,
        f"{path}/_published",
        version + 1,
        {"folder": version_folder, "replaces": version},
    )


def _validate_output_path(
    spark: SparkSession, path: str, allowed_pattern: re.Pattern
) -> None:
    """Reject a path containing unrelated files, so that a typo cannot overwrite them or mix output in with them."""
    unexpected_names = [
        name
        for name in files.list_names(spark, path)
        if not allowed_pattern.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which is not part of such an output"
        )
