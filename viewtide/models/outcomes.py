"""Models that predict a video's three outcome labels from its catalogue row alone."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p, try_divide

from viewtide.features.labels import get_labelled_videos
from viewtide.functions.metrics import BUCKETS
from viewtide.models.inputs import VideoInputs
from viewtide.models.training import (
    SupervisedModel,
    build_sql_stage,
    build_ridge_stages,
    build_scaling_stage,
)
from viewtide.operators.quantiles import exact_median
from viewtide.sources.outputs import write_table


def build_outcome_examples(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the raw input columns, labels and log-scale regression targets for each video that has a peak."""
    labelled = videos.select("video_id", *VideoInputs.SOURCES).join(
        get_labelled_videos(videos, snapshots), "video_id"
    )
    log_peak = log1p(greatest("peak_view_count", lit(0)))
    return labelled.withColumns(
        {"log_peak": log_peak, "log_days": log1p("days_to_peak")}
    )


def _build_regression_stages(train_df: DataFrame, target_col: str) -> list:
    """Build the stages that compute an ``estimate`` of ``target_col`` from a raw catalogue row."""
    scaling_stage, numeric_cols = build_scaling_stage(
        VideoInputs().transform(train_df), list(VideoInputs.NUMBERS)
    )
    return [
        VideoInputs(),
        scaling_stage,
        *build_ridge_stages(
            train_df, list(VideoInputs.LEVELS), numeric_cols, target_col
        ),
    ]


def _build_peak_views_stages(train_df: DataFrame) -> list:
    """Build the stages that add a log-scale ``estimate`` of the peak views.

    Both class labels are derived by thresholding the peak, which carries more signal per example than either label.
    """
    return _build_regression_stages(train_df, "log_peak")


class TrendModel(SupervisedModel):
    """Predict the ``probability`` that a video will trend, evaluated by the area under the ROC curve."""

    LABEL = "will_trend"
    OUTPUTS = (LABEL, "probability")
    BASE_RATE = 0.25
    UNTRAINED = f"0D AS estimate, {BASE_RATE}D AS probability"

    def stages(self, train_df: DataFrame) -> list:
        calibration = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="reach",
            labelCol=self.LABEL,
            predictionCol="probability",
            regParam=1e-3,
        )
        return [
            *_build_peak_views_stages(train_df),
            VectorAssembler(inputCols=["estimate"], outputCol="reach"),
            calibration,
        ]

    def quality(self, predictions: DataFrame) -> DataFrame:
        # Rounding limits the ROC curve to 10,001 points, which keeps the window partition small.
        roc_points = (
            predictions.filter("held_out")
            .groupBy("held_out", F.round("probability", 4).alias("probability"))
            .agg(
                F.sum(self.LABEL).cast("double").alias("hits"),
                F.sum(1 - col(self.LABEL)).alias("misses"),
            )
        )
        negatives_below = (
            F.sum("misses").over(Window.partitionBy("held_out").orderBy("probability"))
            - col("misses") / 2
        )
        return roc_points.withColumn(
            "pairs_in_order", col("hits") * negatives_below
        ).agg(
            try_divide(F.sum("pairs_in_order"), F.sum("hits") * F.sum("misses")).alias(
                "area_under_roc"
            )
        )

    def score(self, videos: DataFrame, path: str) -> DataFrame:
        """Score newly ingested catalogue rows, write the probabilities to ``path`` and return the table."""
        return write_table(
            self.predict(videos).select(
                "video_id", "poll_id", "channel_id", "probability"
            ),
            path,
        )


class BucketModel(SupervisedModel):
    """Predict a video's performance bucket as ``predicted_bucket``, evaluated with a confusion matrix."""

    LABEL = "performance_bucket"
    OUTPUTS = (LABEL, "predicted_bucket")
    UNTRAINED = f"'{BUCKETS[0]}' AS predicted_bucket"

    def stages(self, train_df: DataFrame) -> list:
        # Nearest-centroid classification: assign the bucket whose mean estimate is closest to the video's. This weights
        # all buckets equally, whereas the most probable bucket would nearly always be the majority class.
        peak_model = Pipeline(stages=_build_peak_views_stages(train_df)).fit(train_df)
        centroids = (
            peak_model.transform(train_df)
            .groupBy(self.LABEL)
            .agg(avg("estimate"))
            .collect()
        )
        distances = (
            f"named_struct('distance', abs(estimate - {mean}D), 'name', '{name}')"
            for name, mean in centroids
        )
        return [
            *peak_model.stages,
            build_sql_stage(
                f"array_min(array({', '.join(distances)})).name AS predicted_bucket"
            ),
        ]

    def quality(self, predictions: DataFrame) -> DataFrame:
        return predictions.filter("held_out").groupBy(*self.OUTPUTS).count()


class DaysToPeakModel(SupervisedModel):
    """Predict a video's days to peak as ``predicted_days``, evaluated on a log scale against a median baseline."""

    LABEL = "days_to_peak"
    OUTPUTS = (LABEL, "predicted_days")
    UNTRAINED = "0D AS predicted_days"

    def stages(self, train_df: DataFrame) -> list:
        inverse_log_stage = build_sql_stage(
            "expm1(least(greatest(estimate, 0), 20)) AS predicted_days"
        )
        return [*_build_regression_stages(train_df, "log_days"), inverse_log_stage]

    def quality(self, predictions: DataFrame) -> DataFrame:
        median = exact_median(
            predictions.filter("NOT held_out"), self.LABEL, [], "median"
        ).scalar()
        held_out = predictions.filter("held_out").withColumn("baseline_days", median)
        return held_out.agg(
            avg(F.abs(log1p("predicted_days") - log1p(self.LABEL))).alias(
                "mean_log_error"
            ),
            avg(F.abs(log1p("baseline_days") - log1p(self.LABEL))).alias(
                "baseline_error"
            ),
        )
