"""Data profiling reports on a store, used to verify a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from viewtide.operators.rows import union_all
from viewtide.sources.store import CATALOGUE, HISTORY, POLLED, Store


def profile_columns(store: Store) -> DataFrame:
    """Return the position, data type, row count and non-null count of each catalogue and history column."""
    return union_all(
        _profile_table_columns(store.scan_table(table), table)
        for table in (CATALOGUE, HISTORY)
    )


def _profile_table_columns(df: DataFrame, table: str) -> DataFrame:
    column_stats = (
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_videos(store: Store) -> DataFrame:
    """Return the catalogue and history row counts and the maximum view count for each video id in either table."""
    catalogue = store.known_video_ids().withColumn("in_catalogue", lit(True))
    history = store.scan_table(HISTORY).withColumn("in_history", lit(True))
    return (
        union_all([catalogue, history])
        .filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            count("in_catalogue").alias("catalogue_rows"),
            count("in_history").alias("snapshot_rows"),
            F.max("view_count").alias("max_view_count"),
        )
    )


def summarize_polled_videos(store: Store) -> DataFrame:
    """Return one summary row per video with a catalogue row or a snapshot ingested from polls."""
    added_videos = store.scan_table(
        CATALOGUE, POLLED, with_poll_id=True
    ).withColumnRenamed("poll_id", "added_poll_id")
    snapshot_stats = (
        store.scan_table(HISTORY, POLLED)
        .groupBy("video_id")
        .agg(
            count("*").alias("new_snapshots"),
            F.max("fetch_timestamp").alias("last_fetch_timestamp"),
            F.max("view_count").alias("max_view_count"),
        )
    )
    attributes = added_videos.select(
        "video_id",
        "added_poll_id",
        "title",
        "subscriber_count",
        "avg_comment_sentiment",
        "added_at",
    )
    return attributes.join(snapshot_stats, "video_id", "full").fillna(
        0, subset="new_snapshots"
    )
