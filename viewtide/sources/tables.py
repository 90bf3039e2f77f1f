"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.sources import files
from viewtide.sources.manifests import read_latest_manifest

# Partition column for response tables partitioned by poll range. Not included in their declared schemas.
POLL_RANGE = "poll_range"


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in a directory using their declared schemas.

    If the directory is a store root, the catalogue and history are resolved through its manifest.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table that is not managed by a store."""
        return f"{self.folder}/{name}.parquet"

    def sources(self, name: str) -> list[str]:
        """Return a table's data paths."""
        return read_latest_manifest(self.spark, self.folder).paths(name) or [
            self.path(name)
        ]

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.sources(name)[0])

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(schemas.TABLES[name])
            .parquet(*self.sources(name))
            .drop(POLL_RANGE)
        )

    @property
    def videos(self) -> DataFrame:
        return self.read("videos")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("video_statistics")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Extra columns are dropped; missing columns raise an error."""
    return df.select(*schema.names).to(schema)
