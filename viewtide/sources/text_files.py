"""Readers for raw legacy CSV exports and JSON Lines landing files. Both preserve file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    split_part,
    struct,
)
from pyspark.sql.types import StructType

from viewtide.operators.ordered import with_row_number
from viewtide.sources.csv_records import read_csv_records


def read_legacy_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read the ``schema`` columns as raw strings, along with the ``line_no`` from ``read_csv_records``.

    Columns are matched by header name. Extra columns are ignored; missing columns raise ``ValueError``.
    """
    records = read_csv_records(spark, path, multiline)
    required_columns = [name for name in schema.names if name != "line_no"]
    if missing_columns := [
        name for name in required_columns if name not in records.header
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return records.rows.select("line_no", *map(records.cell, required_columns))


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``<folder>/<feed>/`` as ``line_id``, ``feed`` and ``raw_line``."""
    feed = split_part("_metadata.file_path", lit("/"), lit(-2))
    lines = spark.read.text(folder, recursiveFileLookup=True).withColumns(
        {"feed": feed, "raw_line": col("value")}
    )
    return _with_line_number(
        _with_file_position(lines, ["feed", "raw_line"]), "line_id"
    ).select("line_id", "feed", "raw_line")


def _with_line_number(positioned_df: DataFrame, output_column: str) -> DataFrame:
    return with_row_number(
        positioned_df, output_column, by=[], order=["place"], block="split"
    )


def _with_file_position(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``split`` (input split) and ``place`` (position within it), which order lines by file path and offset."""
    split = struct(
        "_metadata.file_path", col("_metadata.file_block_start").alias("start")
    )
    return df.select(
        *columns, split.alias("split"), monotonically_increasing_id().alias("place")
    )
