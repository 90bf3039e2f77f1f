"""Likes and comments per view, benchmarked against the median for each video's category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, lit, log, when

from viewtide.features.snapshots import timed_snapshots
from viewtide.operators.quantiles import exact_median
from viewtide.operators.rows import dedupe_last
from viewtide.operators.skew import join_dimension
from viewtide.schemas import COUNT_COLUMNS
from viewtide.sources.scratch import stage

_PEER_GROUP_KEYS = ["category_id", "measure"]
# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin (1993).
_MODIFIED_Z_SCALE = 0.6745
_OUTLIER_THRESHOLD = 3.5
_MAD_EPSILON = 1e-9


def compute_engagement_benchmarks(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest per-view ``rate``, category median rate and modified z-score per video and ``measure``.

    Rates are compared on a log scale using exact medians. Zero counts are excluded because hidden counters are
    stored as 0. ``score`` and ``verdict`` are null when the category's median absolute deviation (MAD) is near zero.
    """
    snapshots_with_views = timed_snapshots(snapshots.filter("view_count > 0"))
    latest_snapshots = dedupe_last(
        snapshots_with_views, ["video_id"], ["fetched_at", *COUNT_COLUMNS]
    )
    categories = videos.select(
        "video_id", coalesce("category_id", lit("unknown")).alias("category_id")
    )
    count_cols = [
        col("like_count").alias("likes"),
        col("comment_count").alias("comments"),
    ]
    rates = stage(
        latest_snapshots.join(categories, "video_id")
        .unpivot(
            ["video_id", "category_id", "view_count"], count_cols, "measure", "count"
        )
        .filter("count > 0")
        .withColumn("rate", col("count") / col("view_count"))
        .withColumn("level", log("rate"))
    )
    deviation = col("level") - col("centre")
    rates_with_deviation = stage(
        _with_group_median(rates, "level", "centre").withColumn(
            "distance", F.abs(deviation)
        )
    )
    z_score = when(
        col("spread") >= _MAD_EPSILON, _MODIFIED_Z_SCALE * deviation / col("spread")
    )
    outlier_label = (
        when(z_score > _OUTLIER_THRESHOLD, "high")
        .when(z_score < -_OUTLIER_THRESHOLD, "low")
        .when(z_score.isNotNull(), "usual")
    )
    benchmark_cols = [
        exp("centre").alias("typical_rate"),
        z_score.alias("score"),
        outlier_label.alias("verdict"),
    ]
    rates_with_mad = _with_group_median(rates_with_deviation, "distance", "spread")
    return rates_with_mad.select(
        "video_id", "measure", "category_id", "view_count", "rate", *benchmark_cols
    )


def _with_group_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    return join_dimension(
        df,
        stage(
            exact_median(
                df,
                value_col,
                _PEER_GROUP_KEYS,
                output_col,
                block=floor(col(value_col) * 4096),
            )
        ),
        _PEER_GROUP_KEYS,
    )
