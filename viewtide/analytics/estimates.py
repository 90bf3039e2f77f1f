"""Approximate aggregations using mergeable, bounded-size sketches with documented error bounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from viewtide.analytics.tags import explode_tags
from viewtide.features.snapshots import join_snapshots
from viewtide.functions.metrics import BUCKET_EDGE_PERCENTILES
from viewtide.functions.times import utc_day, week_start
from viewtide.operators.skew import coalesce_for_sketch
from viewtide.session import get_shuffle_partitions
from viewtide.sources.outputs import write_table

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_bucket_edges(peaks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the three inner bucket edges to within ``rank_error`` from the output of ``compute_video_peaks``.

    Spark's quantile sketch does not support weights. To avoid expanding to one row per snapshot, each
    shard sorts its videos by peak and samples the peak at every ``stride``-th snapshot. Sampling shifts ranks
    by less than one stride per shard, using half of the error budget. The sketch adds at most another tenth.
    """
    peaks = peaks.filter(col("peak_view_count").isNotNull())
    (total_snapshots,) = peaks.agg(zeroifnull(F.sum("snapshot_count"))).first()
    num_shards = get_shuffle_partitions(peaks.sparkSession)
    stride = max(1, int(total_snapshots * rank_error / 2 / num_shards))

    shard_window = Window.partitionBy(
        pmod(xxhash64("video_id"), lit(num_shards))
    ).orderBy("peak_view_count")
    cumulative_count = F.sum("snapshot_count").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample_count = floor(cumulative_count / stride) - floor(
        (cumulative_count - col("snapshot_count")) / stride
    )
    percentiles = list(BUCKET_EDGE_PERCENTILES[1:-1])
    approx_quantiles = percentile_approx(
        "peak", [p / 100 for p in percentiles], int(10 / rank_error)
    )
    return (
        peaks.withColumn("strides", sample_count.cast("int"))
        .select(explode(array_repeat("peak_view_count", "strides")).alias("peak"))
        .agg(map_from_arrays(lit(percentiles), approx_quantiles).alias("edges"))
        .select(
            explode("edges").alias("percent", "edge"),
            lit(total_snapshots).cast("long").alias("row_count"),
        )
    )


def estimate_velocity_percentiles(
    videos: DataFrame, snapshots: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of views per day by category and age band, to within ``rank_error``."""
    age_days = col("days_since_published")
    age_band = (
        when(age_days == 0, "0")
        .when(age_days < 7, "1-6")
        .when(age_days < 30, "7-29")
        .otherwise("30+")
    )
    percentiles = (50, 90, 99)
    approx_quantiles = percentile_approx(
        "views_per_day", [p / 100 for p in percentiles], int(5 / rank_error)
    )
    return (
        coalesce_for_sketch(
            join_snapshots(
                videos, snapshots.filter(col("view_count").isNotNull()), "category_id"
            )
        )
        .groupBy(
            coalesce("category_id", lit("unknown")).alias("category_id"),
            age_band.alias("age_band"),
        )
        .agg(
            count("*").alias("row_count"),
            *(approx_quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def write_chart_sketches(entries: DataFrame, path: str) -> DataFrame:
    """Write the chart entry count and a HyperLogLog sketch of video IDs for each region and day."""
    daily_sketches = entries.groupBy("region", utc_day("fetched_at").alias("day")).agg(
        count("*").alias("entry_count"),
        hll_sketch_agg(xxhash64("video_id"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    return write_table(daily_sketches, path)


def estimate_distinct_chart_videos(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct charting videos per day, week and month, by region and for 'ALL'."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.withColumn("region", explode(array("region", lit("ALL"))))
        .select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_videos"),
        )
    )


def estimate_frequent_tags(videos: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every tag with at least ``min_share`` of all tag occurrences, and none with less than half that share.

    A Misra-Gries sketch of this size overcounts by less than a quarter of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    top_tags = call_function(
        "approx_top_k", col("tag"), lit(int(2 / min_share)), lit(int(20 / min_share))
    )
    return (
        coalesce_for_sketch(explode_tags(videos))
        .agg(top_tags.alias("top"), count("*").alias("total_uses"))
        .select(inline("top").alias("tag", "estimated_count"), "total_uses")
        .filter(col("estimated_count") >= share_threshold * col("total_uses"))
    )
