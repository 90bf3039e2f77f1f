"""Shared source, checkpoint and state store configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.session import is_local, overridden, get_shuffle_partitions
from viewtide.sources.batch_tables import KeyedTable
from viewtide.sources.scratch import scratch_scope
from viewtide.sources.tables import POLL_RANGE

# Defaults that the session config can override. State never expires, so it must be kept off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, table: str, path: str, max_batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the given input table.

    A backlog is processed in micro-batches of up to ``max_batch_bytes``.
    """
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path).drop(POLL_RANGE)


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and output tables under ``folder`` and resume from them.

    Without a trigger ``interval`` such as '5 minutes', the job processes all available data and stops.
    ``state_partitions`` is fixed on the first run. It defaults to the session's shuffle partition count,
    or to the core count in local mode, since each partition needs a RocksDB instance and a commit per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.interval = interval
        default_partitions = (
            spark.sparkContext.defaultParallelism
            if is_local(spark)
            else get_shuffle_partitions(spark)
        )
        self.state_partitions = state_partitions or default_partitions

    @abstractmethod
    def start(self, *inputs: DataFrame) -> StreamingQuery:
        """Start the query. ``inputs`` are the job's streams, followed by any static tables it needs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current results from the job's output tables."""

    def _keyed_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _launch(
        self, df: DataFrame, mode: str, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query in the given output mode that passes each micro-batch of ``df`` to ``write_batch``."""

        def write_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(batch_df, batch_id)

        writer = df.writeStream.outputMode(mode).foreachBatch(write_in_scope)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        state_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_CONF.items()
        }
        # A query copies the session config on start, so the original values can be restored immediately.
        with overridden(
            self.spark,
            state_conf | {"spark.sql.shuffle.partitions": str(self.state_partitions)},
        ):
            return writer.start()
