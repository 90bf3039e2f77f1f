"""Peak view counts and the labels derived from them.

Snapshots are aggregated to one row per video before any join or shuffle, so videos with many
snapshots do not cause data skew after the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from viewtide.features.catalogue import filter_published_videos
from viewtide.features.snapshots import timed_snapshots
from viewtide.functions.extremes import earliest_time_of_peak
from viewtide.functions.metrics import (
    BUCKET_EDGE_PERCENTILES,
    TREND_PERCENTILE,
    days_since_published,
    performance_bucket,
    will_trend,
)
from viewtide.operators.quantiles import exact_quantiles
from viewtide.sources.scratch import stage

PEAK_COLUMNS = ("video_id", "snapshot_count", "peak_view_count", "days_to_peak")


def peak_aggregates(views_col: str, timestamp_col: str) -> list[Column]:
    """Return aggregate expressions for ``peak_view_count`` and ``peak_at``, the earliest time with that count."""
    return [
        F.max(views_col).alias("peak_view_count"),
        earliest_time_of_peak(views_col, timestamp_col).alias("peak_at"),
    ]


def aggregate_snapshot_peaks(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``snapshot_count``, the peak and any ``extra_aggs`` per video from batch or streaming snapshots."""
    return snapshots.groupBy("video_id").agg(
        count("*").alias("snapshot_count"),
        *peak_aggregates("view_count", "fetched_at"),
        *extra_aggs
    )


def attach_days_to_peak(peaks: DataFrame, videos: DataFrame) -> DataFrame:
    """Inner join peaks to published videos and add ``days_to_peak``, the video's age at its peak."""
    joined = peaks.join(filter_published_videos(videos), "video_id")
    return joined.withColumn(
        "days_to_peak", days_since_published("peak_at", "published_at")
    )


def compute_video_peaks(
    videos: DataFrame, snapshots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute ``PEAK_COLUMNS`` for each observed, published video, staged because labelling rereads them.

    ``extra_cols`` lists additional columns to keep: any catalogue column, or ``peak_like_count``.
    """
    peaks = aggregate_snapshot_peaks(
        timed_snapshots(snapshots), F.max("like_count").alias("peak_like_count")
    )
    return stage(attach_days_to_peak(peaks, videos).select(*PEAK_COLUMNS, *extra_cols))


def compute_bucket_edges(peaks: DataFrame) -> DataFrame:
    """Compute the exact peak-view ``edge`` at each ``percent``, weighting videos by snapshot count."""
    edges = exact_quantiles(
        peaks, "peak_view_count", BUCKET_EDGE_PERCENTILES, weight="snapshot_count"
    )
    return edges.withColumnRenamed("quantile", "edge")


def with_labels(peaks: DataFrame) -> DataFrame:
    """Add ``will_trend`` and ``performance_bucket``, using bucket edges computed over all of ``peaks``."""
    edges = dict(compute_bucket_edges(peaks).select("percent", "edge").collect())
    return peaks.withColumns(
        {
            "will_trend": will_trend("peak_view_count", edges.get(TREND_PERCENTILE)),
            "performance_bucket": performance_bucket("peak_view_count", edges),
        }
    )


def video_labels(
    videos: DataFrame, snapshots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute video peaks and add labels. The peak and bucket are null if all of a video's view counts are null."""
    return with_labels(compute_video_peaks(videos, snapshots, *extra_cols))


def get_labelled_videos(
    videos: DataFrame, snapshots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return labelled videos with a non-null peak, the population used by the reports and models."""
    return video_labels(videos, snapshots, *extra_cols).filter(
        col("peak_view_count").isNotNull()
    )
