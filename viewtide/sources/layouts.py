"""Key-based Parquet layouts: sorted for point lookups, and bucketed for full-table joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Parquet stores min/max statistics per page, so a key lookup in a sorted file reads only one small page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def write_bucketed(df: DataFrame, path: str, bucket_key: str, n_buckets: int) -> None:
    """Write bucketed Parquet to a new folder.

    Input that is hash-partitioned by ``bucket_key`` into ``n_buckets`` partitions produces one file per bucket.
    """
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = (
            df.write.format("parquet")
            .bucketBy(n_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.option("path", path).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` so that joins and aggregations on ``bucket_key`` avoid a shuffle."""
    with _temporary_table_name(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so its files and DataFrames remain valid
    after it is dropped.
    """
    table_name = f"viewtide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
