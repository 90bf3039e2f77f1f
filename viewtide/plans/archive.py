"""Archive stale videos that polls no longer return. Otherwise each one costs a request on every poll indefinitely."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from viewtide.functions.times import parse_utc
from viewtide.operators.rows import union_all
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage_with_metrics
from viewtide.sources.store import (
    ARCHIVED_CATALOGUE,
    ARCHIVED_HISTORY,
    CATALOGUE,
    HISTORY,
    STORED,
    LoadTransaction,
    Store,
)

ARCHIVE_TABLES = {CATALOGUE: ARCHIVED_CATALOGUE, HISTORY: ARCHIVED_HISTORY}

# The timestamp column in each table that records when a video was seen.
_LAST_SEEN_COLUMNS = {CATALOGUE: "added_at", HISTORY: "fetch_timestamp"}


def find_stale_videos(store: Store, cutoff: datetime) -> DataFrame:
    """Return catalogue ids last stored or observed before ``cutoff``. Videos with no valid timestamp are not stale."""
    observations = union_all(
        _sightings(store, table, timestamp_col)
        for table, timestamp_col in _LAST_SEEN_COLUMNS.items()
    )
    videos = observations.groupBy("video_id").agg(
        F.max("seen").alias("last_seen"), F.max(CATALOGUE).alias("is_stored")
    )
    return videos.filter(col("is_stored") & (col("last_seen") < lit(cutoff))).select(
        "video_id"
    )


def archive_lost_videos(store: Store, cutoff: datetime) -> int:
    """Move stale videos and all their snapshots, unchanged, to the archive tables and return the video count.

    All four tables are updated in one transaction, so a row never appears in both places or in neither, even after
    a failure. An interrupted run can simply be rerun. Nothing is written if no videos are stale.
    """
    txn = LoadTransaction(store, STORED)
    stale_ids, metrics = stage_with_metrics(
        find_stale_videos(store, cutoff), n=count("*")
    )
    if metrics["n"]:
        for table, archive_table in ARCHIVE_TABLES.items():
            txn.append(
                archive_table,
                join_dimension(
                    store.scan_table(table, with_poll_id=True),
                    stale_ids,
                    ["video_id"],
                    "left_semi",
                ),
            )
            txn.rewrite(
                table,
                lambda df: join_dimension(df, stale_ids, ["video_id"], "left_anti"),
            )
        txn.publish()
    return metrics["n"]


def get_video_locations(store: Store) -> DataFrame:
    """Return each video's location (``place``), ``last_seen`` time, and stored and archived snapshot counts.

    ``place`` is 'store' or 'archive' depending on where the catalogue row is, or 'orphan' if there is none. An archived
    video that charts again is reinserted and then reported as 'store'.
    """
    observations = (
        _sightings(store, name, timestamp_col)
        for table, timestamp_col in _LAST_SEEN_COLUMNS.items()
        for name in (table, ARCHIVE_TABLES[table])
    )
    location = (
        when(F.max(CATALOGUE), "store")
        .when(F.max(ARCHIVED_CATALOGUE), "archive")
        .otherwise("orphan")
    )
    by_video = (
        union_all(observations).filter(col("video_id").isNotNull()).groupBy("video_id")
    )
    return by_video.agg(
        location.alias("place"),
        F.max("seen").alias("last_seen"),
        count(HISTORY).alias("stored_snapshots"),
        count(ARCHIVED_HISTORY).alias("archived_snapshots"),
    )


def _sightings(store: Store, table: str, timestamp_col: str) -> DataFrame:
    """Select each row's ``video_id``, its parsed timestamp as ``seen``, and a flag named after the source table."""
    return store.scan_table(table).select(
        "video_id", parse_utc(timestamp_col).alias("seen"), lit(True).alias(table)
    )
