"""Builders for the two training sets: the feature table and the text corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide import schemas
from viewtide.features.catalogue import filter_published_videos, build_video_features
from viewtide.features.labels import PEAK_COLUMNS, aggregate_snapshot_peaks, with_labels
from viewtide.features.snapshots import timed_snapshots, with_velocity
from viewtide.functions.metrics import days_since_published
from viewtide.functions.text import clean_text, corpus_line
from viewtide.operators.rows import union_all
from viewtide.operators.skew import find_hot_keys_from_counts, salted_join
from viewtide.sources.scratch import stage

LABEL_COLUMNS = ("peak_view_count", "will_trend", "days_to_peak", "performance_bucket")
FEATURE_COLUMNS = (
    *schemas.VIDEOS.names,
    "fetch_timestamp",
    *schemas.COUNT_COLUMNS,
    "duration_seconds",
    "days_since_published",
    "channel_age_days",
    "views_per_day",
    "title_length",
    "tag_count",
    *LABEL_COLUMNS,
)


def build_features(
    videos: DataFrame,
    snapshots: DataFrame,
    bucketed_snapshots: Sequence[DataFrame] = (),
) -> DataFrame:
    """Build one labelled row of ``FEATURE_COLUMNS`` per valid snapshot of a published video.

    The labels look ahead: they use the full history, including the row's own ``view_count``. ``bucketed_snapshots``
    are additional parts of that history, bucketed by video and free of hot keys. Each is joined without being shuffled.
    """
    unbucketed, *bucketed = map(timed_snapshots, [snapshots, *bucketed_snapshots])
    history = union_all([unbucketed, *bucketed])
    # Also stage the peaks of unpublished and unknown videos, because their ids may be hot keys.
    joined_peaks = aggregate_snapshot_peaks(history).join(
        filter_published_videos(videos.select("video_id", "published_at")),
        "video_id",
        "left",
    )
    peaks = stage(
        joined_peaks.withColumn(
            "days_to_peak", days_since_published("peak_at", "published_at")
        )
    )
    labels = with_labels(
        peaks.filter(col("published_at").isNotNull()).select(*PEAK_COLUMNS)
    )
    labelled_videos = build_video_features(
        videos.join(labels.select("video_id", *LABEL_COLUMNS), "video_id")
    )
    # A sort-merge join keeps each video's rows contiguous, so Parquet stores its long text values only once.
    labelled_videos = (
        stage(labelled_videos) if bucketed_snapshots else labelled_videos
    ).hint("merge")
    features = salted_join(
        unbucketed,
        labelled_videos,
        find_hot_keys_from_counts(peaks, ["video_id"], "snapshot_count"),
    )
    features = union_all(
        [features, *(df.join(labelled_videos, "video_id") for df in bucketed)]
    )
    return (
        with_velocity(features)
        .withColumnRenamed("fetched_at", "fetch_timestamp")
        .select(*FEATURE_COLUMNS)
    )


def get_observed_video_ids(snapshots: DataFrame) -> DataFrame:
    """Return the distinct video ids that have a snapshot with a valid timestamp."""
    return timed_snapshots(snapshots).select("video_id").distinct()


def filter_corpus_videos(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the videos included in the feature table: published, with at least one valid snapshot."""
    return filter_published_videos(videos).join(
        get_observed_video_ids(snapshots), "video_id", "left_semi"
    )


def build_corpus(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one ``record`` of cleaned title and tags per video in the feature table."""
    record = corpus_line(clean_text("title"), clean_text("tags"))
    return filter_corpus_videos(videos, snapshots).select(
        "video_id", record.alias("record")
    )
