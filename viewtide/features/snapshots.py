"""Snapshot timestamp parsing, deduplication and joins to the video catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewtide.features.catalogue import (
    parse_and_filter_timestamps,
    filter_published_videos,
)
from viewtide.functions.metrics import days_since_published, views_per_day
from viewtide.operators.skew import join_dimension


def timed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a video id and a valid ``fetch_timestamp``, parsed and renamed to ``fetched_at``."""
    with_id = snapshots.filter(col("video_id").isNotNull())
    return parse_and_filter_timestamps(with_id, "fetch_timestamp").withColumnRenamed(
        "fetch_timestamp", "fetched_at"
    )


def get_valid_views(snapshots: DataFrame) -> DataFrame:
    """Return ``video_id``, ``fetched_at`` and ``view_count`` for snapshots where all three are non-null."""
    with_view_count = snapshots.filter(col("view_count").isNotNull())
    return timed_snapshots(with_view_count).select(
        "video_id", "fetched_at", "view_count"
    )


def deduplicate_readings(views: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``view_count``, keeping the maximum per video and timestamp."""
    key_cols = [name for name in views.columns if name != "view_count"]
    return views.groupBy(*key_cols).agg(F.max("view_count").alias("view_count"))


def with_velocity(snapshots: DataFrame) -> DataFrame:
    """Add ``days_since_published`` and ``views_per_day`` to snapshots that have a ``published_at`` column."""
    with_age = snapshots.withColumn(
        "days_since_published", days_since_published("fetched_at", "published_at")
    )
    return with_age.withColumn(
        "views_per_day", views_per_day("view_count", "days_since_published")
    )


def join_snapshots(
    videos: DataFrame, snapshots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join timestamped view counts to published videos, adding velocity columns and the catalogue's ``extra_cols``."""
    published = filter_published_videos(
        videos.select("video_id", "published_at", *extra_cols)
    )
    views = timed_snapshots(snapshots).select("video_id", "fetched_at", "view_count")
    return with_velocity(
        join_dimension(views, published, ["video_id"], census=snapshots)
    )


def find_orphan_snapshots(snapshots: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the unmodified snapshots whose video id is null or not in the catalogue."""
    return join_dimension(
        snapshots, videos.select("video_id"), ["video_id"], "left_anti"
    )
