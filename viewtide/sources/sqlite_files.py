"""Tables of SQLite database files as DataFrames. The files are opened read-only, and only by tasks.

A file on a mounted file system is shared out among tasks by ranges of row ids. One on any other file system is
fetched whole by one task, which Spark allows up to 2 GB.
"""

import sqlite3
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.sources import files
from viewtide.sources.scratch import stage_with_metrics

# The tasks get this module's functions whole, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FETCH_BATCH_SIZE = 5000
_JOURNAL_SUFFIXES = ("-wal", "-journal")
_TABLE_METADATA_SCHEMA = (
    "path string, name string, n_rows long, first long, last long, problem string"
)


class SourceTable(NamedTuple):
    """``n_rows`` is the databases' own count of the ``rows``."""

    rows: DataFrame
    n_rows: int


def read_sqlite(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, StructType],
    rows_per_task: int = 500_000,
) -> dict[str, SourceTable]:
    """The named tables of a database file, or of all those in a folder, with the columns matched by name.

    An absent table or column is a ``ValueError`` at once, and so is a log that a writer has left beside a file.
    A value that its column's type cannot hold exactly, such as text among counts, fails the job that reads it.
    """
    if any(files.exists(spark, f"{location}{suffix}") for suffix in _JOURNAL_SUFFIXES):
        raise ValueError(
            f"{location} has a log beside it; close the program that writes to it"
        )
    is_mounted = files.qualified(spark, location).startswith("file:")
    databases = (
        spark.read.format("binaryFile")
        .load(location)
        .select("path", *["content"] * (not is_mounted))
    )
    columns = {name: to_arrow_schema(schema) for name, schema in tables.items()}
    layout = to_arrow_schema(StructType.fromDDL(_TABLE_METADATA_SCHEMA))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _inspect_table(file, name, schema)
                for file in batch.to_pylist()
                for name, schema in columns.items()
            ]
            yield pa.RecordBatch.from_pylist(found, layout)

    counts = {
        f"n_{name}": F.sum(when(col("name") == name, col("n_rows"))) for name in tables
    }
    extents, seen = stage_with_metrics(
        databases.mapInArrow(survey, _TABLE_METADATA_SCHEMA),
        problem=F.min("problem"),
        **counts,
    )
    if seen["problem"] or any(seen[count] is None for count in counts):
        raise ValueError(seen["problem"] or f"{location} holds no database")

    def table(name: str) -> SourceTable:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in batch.to_pylist():
                    yield from _rows(piece, name, columns[name])

        n_rows, pieces = seen[f"n_{name}"], databases
        if is_mounted:
            pieces = _split_rowid_ranges(
                extents.where(col("name") == name), rows_per_task
            )
            pieces = pieces.repartition(
                max(n_rows // rows_per_task, spark.sparkContext.defaultParallelism)
            )
        return SourceTable(pieces.mapInArrow(read, tables[name]), n_rows)

    return {name: table(name) for name in tables}


def _split_rowid_ranges(extents: DataFrame, rows_per_task: int) -> DataFrame:
    """Cut each file's row ids from ``first`` to ``last`` into equal ranges."""
    width = expr(f"(last - first) DIV ((n_rows - 1) DIV {rows_per_task} + 1) + 1")
    cut = extents.where("n_rows > 0").withColumn("width", width)
    cut = cut.withColumn("first", explode(sequence("first", "last", "width")))
    return cut.selectExpr(
        "path", "first", "first + least(width - 1, last - first) AS last"
    )


def _connect(file: dict) -> closing:
    if "content" not in file:
        return closing(sqlite3.connect(f"{file['path']}?mode=ro&immutable=1", uri=True))
    connection = sqlite3.connect(":memory:")
    # Bytes 18 and 19 say which kind of log a database uses, and one in memory can only have the plain kind.
    connection.deserialize(file["content"][:18] + b"\x01\x01" + file["content"][20:])
    return closing(connection)


def _inspect_table(file: dict, name: str, schema: pa.Schema) -> dict:
    facts = {"path": file["path"], "name": name}
    try:
        with _connect(file) as connection:
            connection.execute(f"{_build_select_sql(name, schema)} LIMIT 0")
            measures = {
                "n_rows": "count(*)",
                "first": "min(rowid)",
                "last": "max(rowid)",
            }
            for fact, measure in measures.items():
                (facts[fact],) = connection.execute(
                    f"SELECT {measure} FROM `{name}`"
                ).fetchone()
    except sqlite3.DatabaseError as error:
        facts["problem"] = f"cannot read {name} from {file['path']}: {error}"
    return facts


def _build_select_sql(name: str, schema: pa.Schema) -> str:
    return f"SELECT {', '.join(f'`{column}`' for column in schema.names)} FROM `{name}`"


def _rows(piece: dict, name: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    within = (
        f" WHERE rowid BETWEEN {piece['first']} AND {piece['last']}"
        if "first" in piece
        else ""
    )
    with _connect(piece) as connection:
        cursor = connection.execute(_build_select_sql(name, schema) + within)
        while rows := cursor.fetchmany(_FETCH_BATCH_SIZE):
            yield pa.record_batch(list(map(_column, zip(*rows), schema)), schema=schema)


def _column(values: Sequence, field: pa.Field) -> pa.Array:
    """SQLite lets any column hold any type. A value of another one is converted if that loses nothing."""
    kind = {"string": str, "int64": int, "double": float, "bool": bool}[str(field.type)]

    def exactly(value):
        is_number = isinstance(value, int | float)
        if not (is_number and (kind is str or kind(value) == value)):
            raise ValueError(
                f"{field.name} holds {value!r}, which is no {kind.__name__}"
            )
        return kind(value)

    if not set(map(type, values)) <= {kind, type(None)}:
        values = [
            value if value is None or type(value) is kind else exactly(value)
            for value in values
        ]
    return pa.array(values, field.type)
