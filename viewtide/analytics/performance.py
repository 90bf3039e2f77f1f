"""Video performance by category, length, channel, publish time and topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    grouping_id,
    lit,
    min_by,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from viewtide.features.catalogue import filter_published_videos
from viewtide.features.labels import get_labelled_videos
from viewtide.features.snapshots import join_snapshots, deduplicate_readings
from viewtide.functions.metrics import BUCKETS, length_band
from viewtide.functions.numbers import duration_seconds, is_finite
from viewtide.functions.text import topic_set
from viewtide.functions.times import utc_day, utc_hour
from viewtide.operators.ordered import (
    RunningAggregate,
    magnitude_block,
    with_timeline_aggregates,
    with_preceding_aggregates,
)
from viewtide.operators.quantiles import exact_median
from viewtide.operators.rows import union_all
from viewtide.operators.skew import find_hot_keys, join_dimension
from viewtide.schemas import COMMENT_COLUMNS
from viewtide.sources.scratch import stage


def aggregate_outcomes(
    labelled_videos: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``video_count``, ``trend_rate``, exact ``median_peak_views`` and ``extra_aggs`` per non-null group."""
    totals = labelled_videos.groupBy(*group_cols).agg(
        count("*").alias("video_count"),
        avg("will_trend").alias("trend_rate"),
        *extra_aggs,
    )
    return totals.join(
        exact_median(
            labelled_videos, "peak_view_count", group_cols, "median_peak_views"
        ),
        list(group_cols),
    )


def build_performance_cube(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build a cube of peak views, trend rate and likes per view by category, channel country and length.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 are set when the respective dimension is rolled up.
    """
    dimensions = ["category_id", "channel_country", "length_band"]
    measures = {
        "video_count": count("*"),
        "total_peak_views": F.sum("peak_view_count"),
        "trend_rate": avg("will_trend"),
        "likes_per_view": try_divide(
            F.sum(coalesce("peak_like_count", lit(0.0))), F.sum("peak_view_count")
        ),
    }
    return (
        get_labelled_videos(
            videos,
            snapshots,
            "category_id",
            "channel_country",
            "duration",
            "peak_like_count",
        )
        .withColumn("seconds", duration_seconds("duration"))
        .withColumn("length_band", length_band("seconds"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def build_channel_scorecard(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Summarize each channel's views, trend rate and viral count, ranked by total peak views. Ties share a rank."""
    labelled_videos = get_labelled_videos(videos, snapshots, "channel_id").filter(
        col("channel_id").isNotNull()
    )
    channel_stats = stage(
        aggregate_outcomes(
            labelled_videos,
            ["channel_id"],
            F.sum("peak_view_count").alias("total_peak_views"),
            count_if(col("performance_bucket") == BUCKETS[-1]).alias("viral_count"),
            min_by("video_id", struct(-col("peak_view_count"), "video_id")).alias(
                "best_video_id"
            ),
        )
    )
    ranks = with_preceding_aggregates(
        channel_stats.groupBy("total_peak_views").count(),
        by=[],
        order=[desc("total_peak_views")],
        block=-magnitude_block("total_peak_views"),
        aggregates={"ahead": RunningAggregate(F.sum, "count")},
    )
    return join_dimension(channel_stats, ranks, ["total_peak_views"]).select(
        "channel_id",
        "video_count",
        "total_peak_views",
        "median_peak_views",
        "trend_rate",
        "viral_count",
        "best_video_id",
        (zeroifnull("ahead") + 1).alias("channel_rank"),
    )


def channel_track_record(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute point-in-time peak view statistics of the channel's earlier videos as of each video's publication.

    To avoid joining videos to all earlier snapshots, each increase in a video's running peak becomes an
    event on the channel's timeline, and each upload takes the running totals from just before it.
    """
    videos = videos.filter(col("channel_id").isNotNull())
    uploads = filter_published_videos(videos).select(
        "video_id", "channel_id", col("published_at").alias("moment")
    )
    timeline = stage(
        union_all([_compute_peak_increments(videos, snapshots), uploads])
        .groupBy("channel_id", "moment")
        .agg(
            count("video_id").alias("uploads"),
            count_if("is_debut").alias("debuts"),
            F.sum("rise").alias("rise"),
            F.max("view_count").alias("highest"),
        )
    )
    running_totals = with_timeline_aggregates(
        timeline,
        find_hot_keys(timeline, ["channel_id"]),
        "moment",
        prior_videos=RunningAggregate(F.sum, "debuts"),
        prior_views=RunningAggregate(F.sum, "rise"),
        prior_best_views=RunningAggregate(F.max, "highest"),
    )
    totals_at_upload = running_totals.filter(col("uploads") > 0)
    return join_dimension(uploads, totals_at_upload, ["channel_id", "moment"]).select(
        "video_id",
        "channel_id",
        zeroifnull("prior_videos").alias("prior_videos"),
        "prior_best_views",
        try_divide(col("prior_views").cast("double"), "prior_videos").alias(
            "prior_mean_views"
        ),
    )


def _compute_peak_increments(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the readings since publication that set or increase a video's running peak, with the increment."""
    readings = join_snapshots(
        videos, snapshots.filter(col("view_count").isNotNull()), "channel_id"
    )
    readings = readings.filter("fetched_at >= published_at").select(
        "video_id", "channel_id", "fetched_at", "view_count"
    )
    hot_keys = find_hot_keys(snapshots, ["video_id"])
    with_prior_peak = with_timeline_aggregates(
        deduplicate_readings(readings),
        hot_keys,
        "fetched_at",
        peak=RunningAggregate(F.max, "view_count"),
    )
    return with_prior_peak.filter("peak IS NULL OR view_count > peak").select(
        "channel_id",
        col("fetched_at").alias("moment"),
        "view_count",
        col("peak").isNull().alias("is_debut"),
        (col("view_count").cast("decimal(20,0)") - zeroifnull("peak")).alias("rise"),
    )


def aggregate_by_publish_time(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate outcomes by channel country and by UTC weekday (1 is Monday) and hour of publication."""
    group_exprs = {
        "country": coalesce("channel_country", lit("unknown")),
        "publish_weekday": weekday(utc_day("published_at")) + 1,
        "publish_hour": utc_hour("published_at"),
    }
    labelled_videos = get_labelled_videos(
        videos, snapshots, "channel_country", "published_at"
    ).withColumns(group_exprs)
    upload_share = col("video_count") / F.sum("video_count").over(
        Window.partitionBy("country")
    )
    return aggregate_outcomes(
        labelled_videos,
        list(group_exprs),
        avg("days_to_peak").alias("mean_days_to_peak"),
    ).select(
        *group_exprs,
        "video_count",
        "trend_rate",
        "mean_days_to_peak",
        "median_peak_views",
        upload_share.alias("upload_share"),
    )


def aggregate_topic_sentiment(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Average the comment metrics per topic and performance bucket, over videos with valid metrics.

    Ingestion stores zero for all three metrics when it gets no comments, so those videos count as unscored.
    """
    metrics = array(*COMMENT_COLUMNS)
    is_scored = forall(metrics, lambda value: is_finite(value)) & exists(
        metrics, lambda value: value != 0
    )
    mean_aliases = zip(
        COMMENT_COLUMNS, ("mean_sentiment", "mean_spread", "mean_replies")
    )
    return (
        get_labelled_videos(videos, snapshots, "topic_categories", *COMMENT_COLUMNS)
        .withColumn("is_scored", is_scored)
        .withColumn("topic", explode(topic_set("topic_categories")))
        .groupBy("topic", "performance_bucket")
        .agg(
            count("*").alias("video_count"),
            count_if("is_scored").alias("scored_count"),
            *(
                avg(when(col("is_scored"), col(column))).alias(name)
                for column, name in mean_aliases
            ),
        )
    )
