"""View count growth over time.

A *reading* is a snapshot with a video ID, a valid timestamp and a view count. Duplicates for the same
video and timestamp resolve to the highest count. Windows over readings are split into blocks for hot
keys to limit skew. Plain windows are only used on daily aggregates, where the date range bounds
the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from viewtide.features.catalogue import filter_published_videos
from viewtide.features.labels import with_labels
from viewtide.features.snapshots import (
    join_snapshots,
    deduplicate_readings,
    get_valid_views,
)
from viewtide.functions.extremes import latest_count
from viewtide.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from viewtide.operators.ordered import (
    RunningAggregate,
    with_timeline_aggregates,
    with_quantile_blocks,
)
from viewtide.operators.quantiles import exact_median
from viewtide.operators.rows import top_k
from viewtide.operators.search import find_first_at_least
from viewtide.operators.skew import find_hot_keys
from viewtide.sources.scratch import stage

VIEW_MILESTONES = (10_000, 100_000, 1_000_000, 10_000_000)
EARLY_HORIZON_HOURS = (24, 48, 168)


def compute_view_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute the view gain and hourly rate since each video's previous reading (null for the first)."""
    gap_seconds = (
        micros_between("previous.fetched_at", "fetched_at") / MICROS_PER_SECOND
    )
    view_gain = col("view_count") - col("previous.view_count")
    return _with_previous_reading(snapshots).select(
        "video_id",
        "fetched_at",
        "view_count",
        gap_seconds.alias("gap_seconds"),
        view_gain.alias("view_gain"),
        (view_gain * 3600.0 / gap_seconds).alias("views_per_hour"),
    )


def detect_counter_anomalies(snapshots: DataFrame) -> DataFrame:
    """Return the readings where the view count decreased, and when it recovered to its previous value.

    A decrease is 'zeroed' if the count dropped to 0 (the value a poll stores for a missing counter),
    a 'dip' if it recovered at the next reading, and a 'correction' otherwise.
    """
    # A decrease is always below the running maximum, and a recovery directly follows a reading that is.
    # Filter out all other readings early, since they make up nearly the whole history.
    candidates = stage(
        _with_previous_reading(
            snapshots,
            place=RunningAggregate(F.sum, lit(1)),
            highest=RunningAggregate(F.max, "view_count"),
        )
        .withColumn("previous_count", col("previous.view_count"))
        .filter("least(view_count, previous_count) < highest")
        .select("video_id", "place", "fetched_at", "view_count", "previous_count")
    )
    decreases = candidates.filter("view_count < previous_count").withColumns(
        {"after": col("place"), "threshold": col("previous_count")}
    )
    view_counts = candidates.select(
        "video_id", "place", col("view_count").alias("value"), "fetched_at"
    )
    anomaly_kind = (
        when(col("view_count") == 0, "zeroed")
        .when(col("found.place") == col("place") + 1, "dip")
        .otherwise("correction")
    )
    return find_first_at_least(view_counts, decreases, "video_id").select(
        "video_id",
        "fetched_at",
        "view_count",
        "previous_count",
        col("found.fetched_at").alias("recovered_at"),
        anomaly_kind.alias("kind"),
    )


def _with_previous_reading(
    snapshots: DataFrame, **extra_aggs: RunningAggregate
) -> DataFrame:
    """Add the video's ``previous`` reading to each reading, plus ``extra_aggs`` over its earlier readings."""
    hot_keys = find_hot_keys(snapshots, ["video_id"])
    previous = RunningAggregate(F.max, struct("fetched_at", "view_count"))
    return with_timeline_aggregates(
        deduplicate_readings(get_valid_views(snapshots)),
        hot_keys,
        "fetched_at",
        previous=previous,
        **extra_aggs,
    )


def build_daily_view_series(snapshots: DataFrame) -> DataFrame:
    """Return one row per video and day from its first reading to its last, forward-filling gaps."""
    video_window = Window.partitionBy("video_id").orderBy("day")
    fill_end_day = coalesce(date_sub(lead("day").over(video_window), 1), "day")
    view_gain = col("view_count") - lag("view_count").over(video_window)
    is_observed = col("fetch_day") == col("day")
    return (
        _get_daily_closing_views(
            deduplicate_readings(get_valid_views(snapshots)),
            count("*").alias("readings"),
        )
        .withColumns({"carried_until": fill_end_day, "gain": view_gain})
        .withColumn("fetch_day", explode(sequence("day", "carried_until")))
        .select(
            "video_id",
            "fetch_day",
            "view_count",
            when(is_observed, col("readings")).otherwise(0).alias("reading_count"),
            when(is_observed, col("gain")).otherwise(0).alias("view_gain"),
        )
    )


def get_daily_top_gainers(
    videos: DataFrame, snapshots: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` videos per day and category by day-over-day gain in closing view count."""
    previous_close = lag(struct("day", "view_count")).over(
        Window.partitionBy("video_id").orderBy("day")
    )
    gains = (
        _get_daily_closing_views(get_valid_views(snapshots))
        .withColumn("before", previous_close)
        .filter(
            (datediff("day", "before.day") == 1)
            & (col("view_count") > col("before.view_count"))
        )
        .withColumn("view_gain", col("view_count") - col("before.view_count"))
        .join(videos.select("video_id", "category_id").dropna(), "video_id")
    )
    return top_k(
        gains, ["day", "category_id"], [desc("view_gain"), "video_id"], k, "gain_rank"
    ).select(
        col("day").alias("fetch_day"),
        "category_id",
        "gain_rank",
        "video_id",
        "view_gain",
        "view_count",
    )


def _get_daily_closing_views(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest view count for each video and UTC ``day``, plus ``extra_aggs``."""
    closing_views = latest_count("view_count", "fetched_at").alias("view_count")
    return readings.groupBy("video_id", utc_day("fetched_at").alias("day")).agg(
        closing_views, *extra_aggs
    )


def view_milestones(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute when each video was first observed at each of ``VIEW_MILESTONES``, and the hours since publication."""
    milestone_aggs = (
        struct(
            lit(milestone).cast("long").alias("milestone"),
            F.min(when(col("view_count") >= milestone, col("fetched_at"))).alias(
                "reached_at"
            ),
        )
        for milestone in VIEW_MILESTONES
    )
    hours_to_reach = (
        greatest(micros_between("published_at", "reached_at"), lit(0)) / MICROS_PER_HOUR
    )
    return (
        get_valid_views(snapshots.filter(col("view_count") >= min(VIEW_MILESTONES)))
        .groupBy("video_id")
        .agg(array(*milestone_aggs).alias("sightings"))
        .join(filter_published_videos(videos), "video_id")
        .select("video_id", "published_at", inline("sightings"))
        .filter(col("reached_at").isNotNull())
        .select(
            "video_id",
            "milestone",
            "reached_at",
            hours_to_reach.alias("hours_to_reach"),
        )
    )


def get_first_week_readings(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the readings from each video's first week, with the video's ``age`` in microseconds."""
    readings = join_snapshots(videos, snapshots.filter(col("view_count").isNotNull()))
    readings = readings.select(
        "video_id",
        micros_between("published_at", "fetched_at").alias("age"),
        "view_count",
    )
    return deduplicate_readings(
        readings.filter(
            col("age").between(0, max(EARLY_HORIZON_HOURS) * MICROS_PER_HOUR)
        )
    )


def latest_reading_within(hours: int) -> Column:
    """Return an aggregate for the ``age`` and ``view_count`` of the latest reading within ``hours`` of publication.

    Apply it to the output of ``get_first_week_readings``.
    """
    return F.max(
        when(col("age") <= hours * MICROS_PER_HOUR, struct("age", "view_count"))
    )


def compute_early_views(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute every published video's last known view count at each of ``EARLY_HORIZON_HOURS``."""
    horizon_aggs = (
        latest_reading_within(hours)["view_count"].alias(f"views_{hours}h")
        for hours in EARLY_HORIZON_HOURS
    )
    first_week = (
        get_first_week_readings(videos, snapshots)
        .groupBy("video_id")
        .agg(*horizon_aggs, count("*").alias("reading_count"))
    )
    published_ids = filter_published_videos(videos).select("video_id")
    return published_ids.join(first_week, "video_id", "left").fillna(
        0, subset="reading_count"
    )


def compute_growth_curves(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the share of peak views that videos have reached, by performance bucket and age in days."""
    views_by_age = stage(
        join_snapshots(videos, snapshots)
        .groupBy("video_id", "days_since_published")
        .agg(count("*").alias("snapshot_count"), F.max("view_count").alias("views"))
        .withColumn(
            "peak_view_count", F.max("views").over(Window.partitionBy("video_id"))
        )
        .drop("video_id")
    )
    # The per-age snapshot counts sum to each video's total, so these rows give the standard label thresholds.
    curve_points = (
        with_labels(views_by_age)
        .filter(col("views").isNotNull() & (col("peak_view_count") > 0))
        .withColumn("share", try_divide("views", "peak_view_count"))
    )
    group_cols = ["performance_bucket", "days_since_published"]
    return (
        curve_points.groupBy(*group_cols)
        .agg(count("*").alias("video_count"), avg("share").alias("mean_share"))
        .join(
            exact_median(
                with_quantile_blocks(curve_points, "share", "block"),
                "share",
                group_cols,
                "median_share",
                "block",
            ),
            group_cols,
        )
        .join(
            exact_median(curve_points, "views", group_cols, "median_views"), group_cols
        )
    )
