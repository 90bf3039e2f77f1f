"""Data quality checks of the stored data against the polling schedule, landed details and legacy exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from viewtide.features.catalogue import parse_and_filter_timestamps
from viewtide.features.snapshots import timed_snapshots, get_valid_views
from viewtide.functions.times import utc_day
from viewtide.operators.rows import dedupe_last, union_all

DRIFT_FIELDS = (
    "title",
    "description",
    "tags",
    "category_id",
    "duration",
    "channel_title",
)


def detect_metadata_drift(videos: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per video and field whose stored value differs from the latest landed ``details``."""
    order_cols = ["poll_id", "response_id", "position"]
    landed_details = details.select(
        "video_id", *order_cols, "fetched_at", struct(*DRIFT_FIELDS).alias("latest")
    )
    comparisons = (
        struct(
            lit(name).alias("field"),
            col(name).alias("stored_value"),
            col("latest")[name].alias("latest_value"),
        )
        for name in DRIFT_FIELDS
    )
    return (
        videos.join(dedupe_last(landed_details, ["video_id"], order_cols), "video_id")
        .select(
            "video_id", inline(array(*comparisons)), col("fetched_at").alias("seen_at")
        )
        .filter(~col("stored_value").eqNullSafe(col("latest_value")))
    )


def reconcile_views(legacy: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the daily maximum view counts of the legacy and stored histories, for videos present in both."""
    sources = {"legacy_views": legacy, "stored_views": stored}
    legacy_views, stored_views = (col(name) for name in sources)
    video_window = Window.partitionBy("video_id")
    status = (
        when(stored_views.isNull(), "legacy_only")
        .when(legacy_views.isNull(), "stored_only")
        .when(legacy_views == stored_views, "equal")
        .otherwise("different")
    )
    return (
        union_all(
            get_valid_views(df).withColumnRenamed("view_count", name)
            for name, df in sources.items()
        )
        .groupBy("video_id", utc_day("fetched_at").alias("fetch_day"))
        .agg(*(F.max(name).alias(name) for name in sources))
        .withColumn(
            "in_both",
            (count(legacy_views).over(video_window) > 0)
            & (count(stored_views).over(video_window) > 0),
        )
        .filter("in_both")
        .select(
            "video_id",
            "fetch_day",
            *sources,
            (legacy_views - stored_views).alias("difference"),
            status.alias("status")
        )
    )


def compute_tracking_coverage(
    videos: DataFrame, snapshots: DataFrame, stale_days: int = 7
) -> DataFrame:
    """Count the tracked, observed and stale (unobserved for ``stale_days`` tracked days) videos per day.

    Each video emits deltas only on the days it changes a count, which avoids a row per video and day.
    """
    daily_deltas = (
        _compute_coverage_deltas(videos, snapshots, stale_days)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("tracked", "observed", "stale")))
    )
    # These unpartitioned windows are safe: with one row per day, the date range bounds their size.
    cumulative_window = Window.orderBy("day")
    forward_window = cumulative_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    running_totals = daily_deltas.withColumns(
        {
            "tracked_count": F.sum("tracked").over(cumulative_window),
            "stale_count": F.sum("stale").over(cumulative_window),
            "has_begun": F.sum("observed").over(cumulative_window) > 0,
            "last_day": F.max(when(col("observed") > 0, col("day"))).over(
                forward_window
            ),
            "next_change": lead("day").over(cumulative_window),
        }
    )
    observed_count = when(col("fetch_day") == col("day"), col("observed")).otherwise(0)
    return (
        running_totals.filter(col("has_begun") & col("last_day").isNotNull())
        .withColumn(
            "fetch_day",
            explode(sequence("day", least("last_day", date_sub("next_change", 1)))),
        )
        .select(
            "fetch_day",
            "tracked_count",
            observed_count.alias("observed_count"),
            (observed_count / col("tracked_count")).alias("coverage"),
            "stale_count",
        )
    )


def _compute_coverage_deltas(
    videos: DataFrame, snapshots: DataFrame, stale_days: int
) -> DataFrame:
    """Return each video's +1/-1 deltas to the ``tracked`` and ``stale`` counts, and its ``observed`` days."""
    # Staleness is measured from the last observation or, initially, from the day before tracking starts.
    baselines = parse_and_filter_timestamps(videos, "added_at").select(
        "video_id",
        date_sub(utc_day("added_at"), 1).alias("day"),
        lit(True).alias("is_eve"),
    )
    observations = timed_snapshots(snapshots).select(
        "video_id", utc_day("fetched_at").alias("day"), lit(False).alias("is_eve")
    )
    video_window = Window.partitionBy("video_id").orderBy("day")
    events = (
        baselines.unionByName(observations)
        .groupBy("video_id", "day")
        .agg(F.max("is_eve").alias("is_eve"))
        .withColumns(
            {
                "is_tracked": F.max("is_eve").over(video_window),
                "next_seen": lead("day").over(video_window),
            }
        )
        .filter("is_tracked")
    )

    def make_delta(
        day: Column, tracked: int = 0, observed: int = 0, stale: int = 0
    ) -> Column:
        increments = {"tracked": tracked, "observed": observed, "stale": stale}
        return struct(
            day.alias("day"),
            *(lit(increment).alias(name) for name, increment in increments.items())
        )

    stale_from = date_add("day", stale_days)
    becomes_stale = col("next_seen").isNull() | (col("next_seen") > stale_from)
    deltas = array(
        make_delta(when(col("is_eve"), date_add("day", 1)), tracked=1),
        make_delta(when(~col("is_eve"), col("day")), observed=1),
        make_delta(when(becomes_stale, stale_from), stale=1),
        make_delta(when(becomes_stale, col("next_seen")), stale=-1),
    )
    return events.select(inline(deltas)).filter(col("day").isNotNull())
