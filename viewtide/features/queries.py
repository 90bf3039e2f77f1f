"""Feature and label queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.features import audit, catalogue, labels, snapshots, table
from viewtide.sources.tables import Tables


def clean_video_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's five cleaned text fields, title length and tag count."""
    cleaned = catalogue.with_clean_text(Tables(spark, data_dir).videos)
    return cleaned.select(
        "video_id", *catalogue.CLEANED_COLUMNS, "title_length", "tag_count"
    )


def video_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's parsed timestamps, duration and channel age at publication."""
    return catalogue.with_time_features(Tables(spark, data_dir).videos).select(
        "video_id",
        "published_at",
        "channel_published_at",
        "channel_age_days",
        "duration_seconds",
    )


def snapshot_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid snapshot with the video's age in days and views per day."""
    tables = Tables(spark, data_dir)
    return (
        snapshots.join_snapshots(tables.videos, tables.snapshots)
        .withColumnRenamed("fetched_at", "fetch_timestamp")
        .select(
            "video_id",
            "fetch_timestamp",
            "view_count",
            "days_since_published",
            "views_per_day",
        )
    )


def orphan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with no matching video in the catalogue."""
    tables = Tables(spark, data_dir)
    return snapshots.find_orphan_snapshots(tables.snapshots, tables.videos)


def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact peak-view edges of the performance buckets; the 75th percentile is the trend threshold."""
    tables = Tables(spark, data_dir)
    return labels.compute_bucket_edges(
        labels.compute_video_peaks(tables.videos, tables.snapshots)
    )


def video_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed video's peak views, days to peak, trend flag and performance bucket."""
    tables = Tables(spark, data_dir)
    return labels.video_labels(tables.videos, tables.snapshots)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of the two nominal features, with their codes and row and video counts."""
    tables = Tables(spark, data_dir)
    return audit.encode_category_levels(tables.videos, tables.snapshots)


def feature_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue and snapshot rows that the feature build keeps or drops, by drop reason."""
    tables = Tables(spark, data_dir)
    return audit.count_rows_by_drop_reason(tables.videos, tables.snapshots)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric feature and its correlation with the trend label."""
    tables = Tables(spark, data_dir)
    return audit.feature_profile(table.build_features(tables.videos, tables.snapshots))


def label_drift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's point-in-time trend threshold and the number of labels that have since changed."""
    tables = Tables(spark, data_dir)
    return audit.backtest_label_drift(tables.videos, tables.snapshots)
