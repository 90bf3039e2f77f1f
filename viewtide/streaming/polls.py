"""Streaming jobs for continuous poll ingestion and feed health monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from viewtide.feeds.responses import FEEDS, read_feeds
from viewtide.functions.times import hour_start
from viewtide.operators.rows import dedupe_salt, dedupe_stream, union_all
from viewtide.plans.consolidation import compact_small_loads
from viewtide.plans.ingest import ingest_polls
from viewtide.plans.inventory import summarize_polled_videos
from viewtide.schemas import DOUBLE, INSTANT, LONG, TEXT, make_struct
from viewtide.sources.batch_tables import KeyedTable
from viewtide.sources.store import Store
from viewtide.sources.tables import Tables
from viewtide.streaming.job import StreamJob


class PollIngest(StreamJob):
    """Ingests each poll from the ``landing`` tables when its completion marker arrives.

    Waiting for the marker prevents a video from being stored permanently before its comments have landed.
    The store's poll log makes batch retries idempotent. For feeds partitioned by poll range, each batch
    reads only the partitions it needs. It also compacts the small parts written by earlier batches.
    """

    def __init__(
        self, store: Store, landing: Tables, folder: str, interval: str | None = None
    ):
        super().__init__(store.spark, folder, interval)
        self._store, self._landing = store, landing

    def start(self, markers: DataFrame) -> StreamingQuery:
        def ingest_batch(batch_markers: DataFrame, _batch_id: int) -> None:
            # Re-read the feeds on every batch to pick up newly landed files.
            ingest_polls(
                self._store,
                batch_markers,
                read_feeds(self._landing, batch_markers),
                self._landing.lexicon,
            )
            compact_small_loads(self._store)

        return self._launch(markers, "append", ingest_batch)

    def result(self) -> DataFrame:
        """Return one row per video with a catalogue row or snapshot ingested from a poll."""
        return summarize_polled_videos(self._store).drop("added_at", "max_view_count")


class FeedHealth(StreamJob):
    """Computes hourly counts of each feed's deliveries, distinct responses, failures, empty responses and items."""

    _SCHEMA = make_struct(
        feed=TEXT,
        hour_start=INSTANT,
        delivery_count=LONG,
        response_count=LONG,
        failed_count=LONG,
        empty_count=LONG,
        item_count=LONG,
        failure_rate=DOUBLE,
    )

    def start(self, *feeds: DataFrame) -> StreamingQuery:
        """Start the query on the five response streams, given in ``FEEDS`` order."""
        item_count = when(col("error").isNull(), zeroifnull(array_size("items")))
        deliveries = union_all(
            responses.select(
                lit(feed.name).alias("feed"),
                hour_start("fetched_at").alias("hour_start"),
                "response_id",
                item_count.alias("items"),
                dedupe_salt(),
            )
            for feed, responses in zip(FEEDS, feeds, strict=True)
        )
        distinct_responses = dedupe_stream(deliveries, ["feed", "response_id"])
        hourly_stats = (
            union_all(
                [
                    distinct_responses,
                    deliveries.select(
                        "feed", "hour_start", lit(True).alias("delivered")
                    ),
                ]
            )
            .groupBy("feed", "hour_start")
            .agg(
                count("delivered").alias("delivery_count"),
                count("response_id").alias("response_count"),
                (count("response_id") - count("items")).alias("failed_count"),
                count_if(col("items") == 0).alias("empty_count"),
                F.sum(zeroifnull("items")).alias("item_count"),
            )
            .withColumn("failure_rate", try_divide("failed_count", "response_count"))
        )
        return self._launch(hourly_stats, "update", self._hours().upsert)

    def result(self) -> DataFrame:
        return self._hours().read()

    def _hours(self) -> KeyedTable:
        return self._keyed_table("hours", self._SCHEMA, ["feed", "hour_start"])
