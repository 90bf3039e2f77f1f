"""Feature table audits: category encodings, dropped rows, feature statistics and label drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    explode,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from viewtide.features.catalogue import filter_published_videos
from viewtide.features.snapshots import timed_snapshots
from viewtide.functions.metrics import TREND_PERCENTILE, will_trend
from viewtide.functions.times import parse_utc, utc_day, week_start
from viewtide.operators.quantiles import exact_quantiles
from viewtide.operators.skew import join_dimension
from viewtide.schemas import COMMENT_COLUMNS, COUNT_COLUMNS
from viewtide.sources.scratch import stage

CATEGORICAL_FEATURES = ("license", "live_broadcast_content")
NUMERIC_FEATURES = (
    "subscriber_count",
    "channel_video_count",
    *COMMENT_COLUMNS,
    *COUNT_COLUMNS,
    "duration_seconds",
    "days_since_published",
    "channel_age_days",
    "views_per_day",
    "title_length",
    "tag_count",
)


def encode_category_levels(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Assign each level of the nominal features a zero-based ordinal code, in sorted order."""
    snapshot_counts = timed_snapshots(snapshots).groupBy("video_id").count()
    code = row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return (
        filter_published_videos(videos)
        .join(snapshot_counts, "video_id")
        .unpivot("count", list(CATEGORICAL_FEATURES), "column_name", "level")
        .filter(col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.sum("count").alias("row_count"), count("*").alias("video_count"))
        .select("column_name", "level", code.alias("code"), "row_count", "video_count")
    )


def count_rows_by_drop_reason(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the rows of both tables by outcome: kept, or the first feature build check they fail."""
    snapshot_counts = snapshots.groupBy("video_id").agg(
        count("*").alias("seen"), count(parse_utc("fetch_timestamp")).alias("timed")
    )
    catalogue = videos.select(
        "video_id", parse_utc("published_at").isNotNull().alias("published")
    )
    total_count = col("seen")
    valid_count = col("timed")
    is_published = col("published")

    drop_reason = (
        when(col("video_id").isNull(), "no_video_id")
        .when(is_published.isNull(), "orphan")
        .when(~is_published, "bad_published_at")
    )
    video_outcome = (
        drop_reason.when(total_count.isNull(), "never_observed")
        .when(valid_count == 0, "no_valid_snapshot")
        .otherwise("kept")
    )

    def outcome_struct(table: str, outcome: Column, row_count: Column) -> Column:
        return struct(
            lit(table).alias("table_name"),
            outcome.alias("outcome"),
            row_count.alias("rows"),
        )

    outcome_counts = array(
        outcome_struct("videos", video_outcome, is_published.isNotNull().cast("long")),
        outcome_struct(
            "video_statistics",
            drop_reason.otherwise("kept"),
            when(is_published, valid_count).otherwise(total_count),
        ),
        outcome_struct(
            "video_statistics",
            lit("bad_fetch_timestamp"),
            when(is_published, total_count - valid_count),
        ),
    )
    return (
        snapshot_counts.join(catalogue, "video_id", "full")
        .select(inline(outcome_counts))
        .filter(col("rows") > 0)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("outcome") != "no_video_id").alias("video_count"),
        )
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Return each numeric feature's null count, range, mean, standard deviation and correlation with ``will_trend``."""
    profiles = features.agg(
        array(*(_feature_stats_struct(name) for name in NUMERIC_FEATURES)).alias(
            "profiles"
        )
    )
    return profiles.select(inline("profiles"))


def _feature_stats_struct(feature: str) -> Column:
    value = col(feature).cast("double")
    trend_rate = avg(when(value.isNotNull(), col("will_trend")))
    # Spark's corr raises on a constant column, where the correlation should just be null.
    stddev_product = stddev_pop(value) * sqrt(trend_rate * (1 - trend_rate))
    correlation = when(
        F.min(value) < F.max(value),
        try_divide(covar_pop(value, "will_trend"), stddev_product),
    )
    return struct(
        lit(feature).alias("feature"),
        (count("*") - count(value)).alias("null_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_pop(value).alias("std_value"),
        correlation.alias("trend_correlation"),
    )


def backtest_label_drift(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute point-in-time labels as of the end of each week and compare them with the current labels.

    All weeks are labelled together in a single scan of the snapshot history.
    """
    weekly_stats = _compute_weekly_cumulative_stats(videos, snapshots)
    quantiles = exact_quantiles(
        weekly_stats,
        "peak",
        [TREND_PERCENTILE],
        by=["week_start"],
        weight="snapshot_count",
    )
    thresholds = stage(
        quantiles.select("week_start", col("quantile").alias("trend_threshold"))
    )
    (final_threshold,) = thresholds.agg(max_by("trend_threshold", "week_start")).first()
    historical_label = will_trend("peak", col("trend_threshold"))
    current_label = will_trend("final_peak", final_threshold)
    return (
        join_dimension(weekly_stats, thresholds, ["week_start"], "left")
        .groupBy("week_start", "trend_threshold")
        .agg(
            count("*").alias("video_count"),
            F.sum(historical_label).alias("trending_count"),
            count_if(historical_label < current_label).alias("later_gained"),
            count_if(historical_label > current_label).alias("later_lost"),
        )
    )


def _compute_weekly_cumulative_stats(
    videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each video's cumulative snapshot count and peak views for every polled week since its first snapshot."""
    # A video has one row per week here, so window partition size is bounded by the number of weeks.
    video_window = Window.partitionBy("video_id")
    cumulative_window = video_window.orderBy("week")
    cumulative_stats = stage(
        timed_snapshots(snapshots)
        .groupBy("video_id", week_start(utc_day("fetched_at")).alias("week"))
        .agg(count("*").alias("rows"), F.max("view_count").alias("views"))
        .join(filter_published_videos(videos).select("video_id"), "video_id")
        .select(
            "week",
            lead("week").over(cumulative_window).alias("next_week"),
            F.sum("rows").over(cumulative_window).alias("snapshot_count"),
            F.max("views").over(cumulative_window).alias("peak"),
            F.max("views").over(video_window).alias("final_peak"),
        )
    )
    (polled_weeks,) = cumulative_stats.agg(collect_set("week")).first()
    effective_weeks = F.filter(
        lit(polled_weeks).cast("array<date>"),
        lambda week: (week >= col("week"))
        & (col("next_week").isNull() | (week < col("next_week"))),
    )
    return cumulative_stats.select(
        explode(effective_weeks).alias("week_start"),
        "snapshot_count",
        "peak",
        "final_peak",
    )
