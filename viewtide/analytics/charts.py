"""Regional chart analytics. Every report takes the entries returned by ``chart_entries``.

Entries are aggregated by day before any window function, so the date range bounds window partition sizes.
"""

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from viewtide.features.catalogue import filter_published_videos
from viewtide.features.snapshots import get_valid_views
from viewtide.feeds.charts import REGIONS, chart_points
from viewtide.functions.extremes import earliest_count, latest_count
from viewtide.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    utc_day,
    week_start,
)
from viewtide.operators.ordered import with_quantile_blocks
from viewtide.operators.quantiles import exact_median, exact_quantiles
from viewtide.operators.rows import dedupe_first, union_all
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage


def compute_chart_runs(entries: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days that a video spent on a region's chart."""
    key_cols = ["region", "video_id"]
    # A poll can span midnight. Tracking the previous day on which the same poll listed the video
    # lets each run count that poll once without collecting its distinct poll IDs.
    previous_listed_day = lag("day").over(
        Window.partitionBy(*key_cols, "poll_id").orderBy("day")
    )
    daily_entries = (
        entries.groupBy(*key_cols, "poll_id", _fetch_day_column())
        .agg(F.min("chart_rank").alias("best_rank"))
        .withColumn("listed_before", previous_listed_day)
        .groupBy(*key_cols, "day", "listed_before")
        .agg(F.min("best_rank").alias("best_rank"), count("*").alias("polls"))
    )
    video_window = Window.partitionBy(*key_cols).orderBy("day")
    is_run_start = coalesce(
        datediff("day", lag("day").over(video_window)) > 1, lit(True)
    )
    is_new_to_run = coalesce(col("listed_before") < col("first_day"), lit(True))
    return (
        daily_entries.withColumn("start", when(is_run_start, col("day")))
        .withColumn("run_number", count("start").over(video_window).cast("int"))
        .withColumn("first_day", F.max("start").over(video_window))
        .groupBy(*key_cols, "run_number", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            (datediff(F.max("day"), "first_day") + 1).alias("run_days"),
            F.min("best_rank").alias("best_rank"),
            F.sum(when(is_new_to_run, col("polls"))).alias("poll_count"),
        )
    )


def compute_rank_changes(entries: DataFrame) -> DataFrame:
    """Compare each video's best daily rank with its rank on the region's previous chart day, including exits."""
    daily_ranks = stage(
        entries.groupBy("region", _fetch_day_column(), "video_id").agg(
            F.min("chart_rank").alias("rank")
        )
    )
    region_window = Window.partitionBy("region").orderBy("day")
    calendar = (
        daily_ranks.select("region", "day")
        .distinct()
        .withColumns(
            {
                "day_before": lag("day").over(region_window),
                "day_after": lead("day").over(region_window),
            }
        )
    )
    video_window = Window.partitionBy("region", "video_id").orderBy("day")
    rank_history = join_dimension(daily_ranks, calendar, ["region", "day"]).withColumns(
        {
            "is_debut": lag("day").over(video_window).isNull(),
            "rank_before": when(
                lag("day").over(video_window) == col("day_before"),
                lag("rank").over(video_window),
            ),
            "exit_day": nullif("day_after", lead("day").over(video_window)),
        }
    )
    rank = col("rank")
    rank_before = col("rank_before")
    move = (
        when(col("is_debut"), "debut")
        .when(rank_before.isNull(), "return")
        .when(rank < rank_before, "up")
        .when(rank > rank_before, "down")
        .otherwise("steady")
    )

    def build_row(
        day_col: str, best_rank: Column, previous_rank: Column, move_type: Column
    ) -> Column:
        return struct(
            col(day_col).alias("chart_day"),
            "video_id",
            best_rank.alias("best_rank"),
            previous_rank.alias("previous_rank"),
            move_type.alias("move"),
        )

    ranked_row = build_row("day", rank, rank_before, move)
    exit_row = build_row("exit_day", lit(None), rank, lit("exit"))
    return (
        rank_history.select("region", inline(array(ranked_row, exit_row)))
        .filter(col("chart_day").isNotNull())
        .withColumn("places_gained", col("previous_rank") - col("best_rank"))
    )


def compute_region_overlap(entries: DataFrame) -> DataFrame:
    """Compute the shared video count and Jaccard similarity for each day and pair of regional charts."""
    region_flags = entries.groupBy(_fetch_day_column(), "video_id").agg(
        *(F.max(col("region") == region).alias(region) for region in REGIONS)
    )
    overlaps = (
        struct(
            lit(a).alias("region_a"),
            lit(b).alias("region_b"),
            count_if(a).alias("a_count"),
            count_if(b).alias("b_count"),
            count_if(col(a) & col(b)).alias("shared_count"),
        )
        for a, b in combinations(sorted(REGIONS), 2)
    )
    return (
        region_flags.groupBy(col("day").alias("chart_day"))
        .agg(array(*overlaps).alias("overlaps"))
        .select("chart_day", inline("overlaps"))
        .filter("a_count > 0 AND b_count > 0")
        .withColumn(
            "jaccard", expr("shared_count / (a_count + b_count - shared_count)")
        )
    )


def compute_region_lead_lag(entries: DataFrame) -> DataFrame:
    """For each ordered region pair, count videos that charted earlier in the first and compute the median lag in hours."""
    poll_and_time = struct("poll_id", "fetched_at")
    first_entries = entries.groupBy("video_id").agg(
        *(
            F.min(when(col("region") == region, poll_and_time)).alias(region)
            for region in REGIONS
        )
    )
    region_pairs = (
        struct(
            lit(a).alias("from_region"),
            lit(b).alias("to_region"),
            col(a).alias("here"),
            col(b).alias("there"),
        )
        for a, b in permutations(REGIONS, 2)
    )
    pair_cols = ["from_region", "to_region"]
    lag_hours = micros_between("here.fetched_at", "there.fetched_at") / MICROS_PER_HOUR
    shared_videos = stage(
        first_entries.select(inline(array(*region_pairs)))
        .filter("here IS NOT NULL AND there IS NOT NULL")
        .select(
            *pair_cols,
            expr("here.poll_id = there.poll_id").alias("is_same_poll"),
            when(expr("here.poll_id < there.poll_id"), lag_hours).alias("lag"),
        )
    )
    counts = shared_videos.groupBy(*pair_cols).agg(
        count("*").alias("shared_videos"),
        count("lag").alias("led_videos"),
        count_if("is_same_poll").alias("same_poll_videos"),
    )
    medians = exact_median(
        with_quantile_blocks(shared_videos, "lag", "block"),
        "lag",
        pair_cols,
        "median_lag_hours",
        "block",
    )
    return counts.join(medians, pair_cols, "left")


def compute_views_at_entry(
    entries: DataFrame, counters: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each video's view count as of its first entry on a region's chart, and the first count at least a day later.

    ``counters`` holds counter items from the landing data, which are unioned with the stored ``snapshots``.
    """
    first_entries = stage(_get_first_chart_entries(entries))
    # Add ID-only rows so that videos without any view counts stay in the result.
    view_counts = union_all(
        [
            get_valid_views(snapshots),
            counters.select("video_id", "fetched_at", "view_count"),
            first_entries.select("video_id"),
        ]
    )
    micros_since_entry = micros_between("entered_at", "fetched_at")
    before_ts = when(micros_since_entry <= 0, col("fetched_at"))
    after_ts = when(micros_since_entry >= MICROS_PER_DAY, col("fetched_at"))
    return (
        join_dimension(
            view_counts,
            first_entries,
            ["video_id"],
            census=snapshots.select("video_id").union(counters.select("video_id")),
        )
        .groupBy("region", "video_id", "entered_at")
        .agg(
            F.max(before_ts).alias("before_at"),
            latest_count("view_count", before_ts).alias("views_before"),
            F.min(after_ts).alias("after_at"),
            earliest_count("view_count", after_ts).alias("views_after"),
        )
        .withColumn("view_gain", col("views_after") - col("views_before"))
    )


def compute_category_share(
    entries: DataFrame, videos: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute each category's share of chart points per region and week."""
    return (
        entries.groupBy(
            "region", week_start(utc_day("fetched_at")).alias("week_start"), "video_id"
        )
        .agg(count("*").alias("entries"), F.sum(chart_points()).alias("points"))
        .join(_get_video_metadata(videos, details, "category_id"), "video_id", "left")
        .groupBy(
            "region",
            "week_start",
            coalesce("category_id", lit("unknown")).alias("category_id"),
        )
        .agg(
            F.sum("entries").alias("entry_count"),
            count("*").alias("video_count"),
            F.sum("points").alias("points"),
        )
        .withColumn(
            "share",
            col("points")
            / F.sum("points").over(Window.partitionBy("region", "week_start")),
        )
    )


def compute_time_to_trend(
    entries: DataFrame, videos: DataFrame, details: DataFrame
) -> DataFrame:
    """Compute the exact median and p90 hours from publication to first chart entry, per region and category.

    All first entries with a valid publication time are included. ``censored_count`` counts videos already on
    the region's first observed chart; they may have charted before polling began, so their hours are upper bounds.
    """
    first_entries = stage(_get_first_chart_entries(entries))
    first_charts = stage(
        first_entries.groupBy("region").agg(F.min("entered_at").alias("first_chart_at"))
    )
    durations = stage(
        join_dimension(first_entries, first_charts, ["region"])
        .join(
            filter_published_videos(
                _get_video_metadata(videos, details, "category_id", "published_at")
            ),
            "video_id",
        )
        .select(
            "region",
            coalesce("category_id", lit("unknown")).alias("category_id"),
            (
                greatest(micros_between("published_at", "entered_at"), lit(0))
                / MICROS_PER_HOUR
            ).alias("hours"),
            (col("entered_at") == col("first_chart_at")).alias("is_censored"),
        )
    )
    group_cols = ["region", "category_id"]
    return (
        exact_quantiles(
            with_quantile_blocks(durations, "hours", "block"),
            "hours",
            [50, 90],
            group_cols,
            block="block",
        )
        .groupBy(*group_cols, col("row_count").alias("video_count"))
        .agg(
            F.min("quantile").alias("median_hours"),
            F.max("quantile").alias("p90_hours"),
        )
        .join(
            durations.groupBy(*group_cols).agg(
                count_if("is_censored").alias("censored_count")
            ),
            group_cols,
        )
    )


def compute_label_agreement(
    entries: DataFrame, labelled_videos: DataFrame
) -> DataFrame:
    """Compute the chart rate and mean chart points for each performance bucket in ``labelled_videos``.

    Labels are derived from view counts alone, so this measures how good a proxy they are for trending.
    """
    video_points = entries.groupBy("video_id").agg(
        F.sum(chart_points()).alias("points")
    )
    return (
        labelled_videos.join(video_points, "video_id", "left")
        .groupBy("performance_bucket")
        .agg(
            count("*").alias("video_count"),
            count("points").alias("charted_count"),
            (count("points") / count("*")).alias("chart_rate"),
            avg("points").alias("mean_points"),
        )
    )


def _get_first_chart_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("region", "video_id").agg(
        F.min("fetched_at").alias("entered_at")
    )


def _get_video_metadata(
    videos: DataFrame, details: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` from each video's catalogue row, even if null, falling back to its earliest ``details`` row."""
    order_cols = ["poll_id", "response_id", "position"]
    # Catalogue rows have null ordering columns, so they sort first and take precedence.
    candidates = union_all(
        [
            videos.select("video_id", *columns),
            details.select("video_id", *columns, *order_cols),
        ]
    )
    return dedupe_first(candidates, ["video_id"], order_cols).drop(*order_cols)


def _fetch_day_column() -> Column:
    return utc_day("fetched_at").alias("day")
