"""Age, velocity and label expressions for the feature table."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from viewtide.functions import ColumnOrName, as_column
from viewtide.functions.times import whole_days_between

# The performance buckets from lowest to highest, and the peak-view percentiles that bound them.
BUCKETS = ("Standard", "Popular", "High-Performing", "Viral")
BUCKET_EDGE_PERCENTILES = (0, 50, 75, 90, 100)
TREND_PERCENTILE = 75


def days_since_published(
    fetched_at: ColumnOrName, published_at: ColumnOrName
) -> Column:
    """Return a video's age at fetch time in whole 24-hour periods, or 0 if fetched before publication."""
    days = whole_days_between(published_at, fetched_at)
    return when(days < 0, 0).otherwise(days)


def channel_age_days(
    published_at: ColumnOrName, channel_published_at: ColumnOrName
) -> Column:
    """Return a channel's age in whole days when a video was published; negative if the video predates it."""
    return whole_days_between(channel_published_at, published_at)


def views_per_day(views: ColumnOrName, age_days: ColumnOrName) -> Column:
    """Return the average views per day since publication, including the current day."""
    return as_column(views) / (as_column(age_days) + 1)


def length_band(seconds: ColumnOrName) -> Column:
    """Bucket a duration as 'short' (up to 1 minute), 'medium' (up to 20) or 'long'; 'unknown' if null or not positive."""
    seconds = as_column(seconds)
    return (
        when(seconds > 1200, "long")
        .when(seconds > 60, "medium")
        .when(seconds > 0, "short")
        .otherwise("unknown")
    )


def will_trend(peak: ColumnOrName, threshold: Column | float | None) -> Column:
    """Return 1 if the peak is at or above the threshold, otherwise 0."""
    return when(as_column(peak) >= lit(threshold), 1).otherwise(0).cast("long")


def performance_bucket(peak: ColumnOrName, edges: Mapping[int, float]) -> Column:
    """Return the lowest bucket whose upper edge is at least the peak; null for null. ``edges`` is keyed by percentile."""
    peak = as_column(peak)
    bucket = when(peak.isNull(), None)
    for name, percentile in zip(BUCKETS, BUCKET_EDGE_PERCENTILES[1:-1]):
        bucket = bucket.when(peak <= lit(edges.get(percentile)), name)
    return bucket.otherwise(BUCKETS[-1])
