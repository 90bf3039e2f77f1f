"""Helpers for running NumPy code in Spark's Python workers, on column slices that fit in the CPU cache."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewtide.sources import files
from viewtide.sources.scratch import get_checkpoint_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_LENGTH = 1 << 18


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which the workers already have.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    temp_dir = files.TemporaryFolder(spark, get_checkpoint_folder(spark)).path
    zip_path = files.qualified(spark, f"{temp_dir}/{Path(temp_dir).name}.zip")
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def sanitize_text(column: str) -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def iter_slices(
    values: pa.Array | pa.ChunkedArray, slice_length: int = _SLICE_LENGTH
) -> Iterator[pa.Array]:
    """Yield slices of a string or list array of about ``slice_length`` bytes or elements, never splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(lengths.astype(np.int64) + 1) // slice_length
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about ``target_bytes``, to make partial aggregation more effective."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def with_derived_columns(
    df: DataFrame,
    source: Column,
    derive: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_length: int = _SLICE_LENGTH,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing existing columns of the same names.

    ``derive`` takes a slice of ``source`` and returns one sequence of values per column. Only
    ``source`` is serialised to Python, and only once, regardless of how the new columns are used.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def to_struct_array(results: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def derive_udf(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(derive(chunk))
                for chunk in iter_slices(values, slice_length)
            ]
        )

    return df.drop(*schema.names).select("*", inline(array(derive_udf(source))))
