"""Early growth models: a first-week view forecast and clustering of growth curves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    exp,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewtide.analytics.growth import get_first_week_readings, latest_reading_within
from viewtide.features.snapshots import join_snapshots
from viewtide.functions.times import MICROS_PER_HOUR
from viewtide.models.inputs import VideoInputs
from viewtide.models.training import (
    SupervisedModel,
    build_sql_stage,
    build_ridge_stages,
)
from viewtide.sources.scratch import stage

SHAPE_DAYS = (1, 2, 4, 7, 10)
SHAPE_HORIZON = 14


def build_forecast_examples(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build examples with early view counts for videos that have views by hour 48 and a later reading by hour 168."""
    return (
        get_first_week_readings(videos, snapshots)
        .groupBy("video_id")
        .agg(
            F.min(when(col("view_count") > 0, struct("age", "view_count"))).alias(
                "first"
            ),
            F.max(when(col("age") <= 48 * MICROS_PER_HOUR, col("view_count"))).alias(
                "highest_48h"
            ),
            latest_reading_within(48).alias("early"),
            latest_reading_within(168).alias("week"),
        )
        .filter("early.view_count > 0 AND week.view_count > 0 AND week.age > early.age")
        .select(
            "video_id",
            "highest_48h",
            (col("first.age") / MICROS_PER_HOUR).alias("hours_first"),
            col("first.view_count").alias("views_first"),
            (col("early.age") / MICROS_PER_HOUR).alias("hours_48h"),
            col("early.view_count").alias("views_48h"),
            col("week.view_count").alias("views_168h"),
        )
        .withColumn("log_growth", log(col("views_168h") / col("views_48h")))
        .join(videos.select("video_id", *VideoInputs.SOURCES), "video_id")
    )


class WeekViewsModel(SupervisedModel):
    """Forecast views after one week as ``predicted_views``, evaluated against a constant growth factor baseline."""

    LABEL = "views_168h"
    OUTPUTS = ("views_48h", LABEL, "predicted_views")
    UNTRAINED = "double(views_48h) AS predicted_views"

    def stages(self, train_df: DataFrame) -> list:
        # Early views follow a power law in the video's age. The exponent observed so far (momentum) predicts
        # the growth over the remaining time. A dip in the latest reading usually recovers.
        curve_stage = build_sql_stage(
            "ln(169 / (1 + hours_48h)) AS time_left",
            "try_divide(ln(highest_48h / views_first), ln((1 + hours_48h) / (1 + hours_first))) AS exponent",
            "exponent IS NULL AS seen_once",
            "least(greatest(coalesce(exponent, 0.7), 0), 2) AS momentum",
            "momentum * time_left AS growth_left",
            "ln(highest_48h / views_48h) AS dip",
        )
        numeric_cols = ["time_left", "seen_once", "momentum", "growth_left", "dip"]
        ridge_stages = build_ridge_stages(
            train_df, ["category_id", "length_band"], numeric_cols, "log_growth"
        )
        return [
            VideoInputs(),
            curve_stage,
            *ridge_stages,
            build_sql_stage("views_48h * exp(estimate) AS predicted_views"),
        ]

    def quality(self, predictions: DataFrame) -> DataFrame:
        def log_ratio(views_col: str) -> Column:
            return log(col(self.LABEL) / col(views_col))

        mean_log_growth = (
            predictions.filter("NOT held_out").agg(avg(log_ratio("views_48h"))).scalar()
        )
        held_out = predictions.filter("held_out").withColumn(
            "baseline_views", col("views_48h") * exp(mean_log_growth)
        )
        return held_out.agg(
            sqrt(avg(log_ratio("predicted_views") ** 2)).alias("rms_log_error"),
            sqrt(avg(log_ratio("baseline_views") ** 2)).alias("baseline_error"),
        )


def compute_growth_shapes(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the share of two-week views reached within each of ``SHAPE_DAYS``, for videos tracked for two weeks."""
    age = col("days_since_published")

    def views_within(days: int) -> Column:
        return zeroifnull(F.max(when(age < days, col("view_count"))))

    total_views = views_within(SHAPE_HORIZON)
    shares = (
        try_divide(views_within(days), total_views).alias(f"share_{days}")
        for days in SHAPE_DAYS
    )
    return (
        join_snapshots(videos, snapshots)
        .groupBy("video_id")
        .agg(
            *shares,
            ((total_views > 0) & (F.max(age) >= SHAPE_HORIZON)).alias("is_complete"),
        )
        .filter("is_complete")
        .drop("is_complete")
    )


def cluster_shapes(shapes: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered from the slowest to the fastest early growth."""
    shapes = stage(shapes)
    if shapes.isEmpty():
        return shapes.withColumn("cluster_id", lit(0))
    features_df = VectorAssembler(
        inputCols=[f"share_{days}" for days in SHAPE_DAYS], outputCol="features"
    ).transform(shapes)
    # The default block solver fails when there are fewer than k distinct points.
    clustered = (
        KMeans(k=k, seed=seed, initSteps=k, maxIter=100, solver="row")
        .fit(features_df)
        .transform(features_df)
    )
    mean_early_shares = clustered.groupBy("prediction").agg(avg("share_2")).collect()
    sorted_clusters = [
        cluster for cluster, _ in sorted(mean_early_shares, key=lambda row: row[::-1])
    ]
    cluster_id = array_position(lit(sorted_clusters), col("prediction")) - 1
    return clustered.select(*shapes.columns, cluster_id.cast("int").alias("cluster_id"))
