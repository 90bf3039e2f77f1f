"""Feature drift between new videos and the catalogue the models were trained on, used as a retraining signal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from viewtide.features.catalogue import with_clean_text, with_time_features
from viewtide.functions.numbers import is_finite
from viewtide.operators.ordered import (
    RunningAggregate,
    magnitude_block,
    with_preceding_aggregates,
)
from viewtide.operators.rows import union_all
from viewtide.operators.skew import join_dimension
from viewtide.schemas import COMMENT_COLUMNS
from viewtide.sources.scratch import stage

NUMERIC_FEATURES = (
    "subscriber_count",
    "channel_video_count",
    *COMMENT_COLUMNS,
    "duration_seconds",
    "channel_age_days",
    "title_length",
    "tag_count",
)
CATEGORICAL_FEATURES = (
    "category_id",
    "channel_country",
    "license",
    "live_broadcast_content",
)

_DATASET_NAMES = ("stored", "new")


def compute_feature_drift(stored_videos: DataFrame, new_videos: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two sets of catalogue rows.

    Numeric features are binned by the exact deciles of ``stored_videos``, and categorical features by value.
    Null and non-finite values share an extra bin. Additive smoothing of 0.5 on both datasets' counts in every
    non-empty bin keeps the index finite. Returns no rows if either input is empty.
    """
    videos = union_all(
        df.withColumn("side", lit(dataset))
        for dataset, df in zip(_DATASET_NAMES, (stored_videos, new_videos))
    )
    videos = stage(
        with_time_features(with_clean_text(videos)).select(
            "side", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    numeric_values = videos.unpivot("side", list(NUMERIC_FEATURES), "feature", "number")
    numeric_values = numeric_values.withColumn(
        "number", when(is_finite("number"), col("number"))
    )
    value_counts = stage(
        union_all(
            [
                numeric_values,
                videos.unpivot("side", list(CATEGORICAL_FEATURES), "feature", "text"),
            ]
        )
        .groupBy("feature", "number", "text")
        .agg(
            *(
                count_if(col("side") == dataset).alias(dataset)
                for dataset in _DATASET_NAMES
            )
        )
    )

    # The cumulative count of smaller stored values gives each value's decile without computing the decile boundaries.
    finite_counts = value_counts.filter("number IS NOT NULL")
    running_aggs = {"below": RunningAggregate(F.sum, "stored")}
    cumulative_counts = with_preceding_aggregates(
        finite_counts, ["feature"], ["number"], magnitude_block("number"), running_aggs
    )
    totals = stage(
        finite_counts.groupBy("feature").agg(
            greatest(F.sum("stored"), lit(1)).alias("n")
        )
    )
    binned = join_dimension(
        cumulative_counts, totals, ["feature"], census=finite_counts
    )
    binned = binned.withColumn(
        "text", expr("string(least(10 * zeroifnull(below) DIV n, 9))")
    )
    bin_counts = (
        union_all([binned, value_counts.filter("number IS NULL")])
        .groupBy("feature", col("text").alias("bin"))
        .agg(*(F.sum(dataset).alias(dataset) for dataset in _DATASET_NAMES))
    )
    p, q = (
        (col(dataset) + 0.5)
        / F.sum(col(dataset) + 0.5).over(Window.partitionBy("feature"))
        for dataset in _DATASET_NAMES
    )
    missing_counts = (
        F.sum(when(isnull("bin"), col(dataset)).otherwise(0)).alias(
            f"{dataset}_missing"
        )
        for dataset in _DATASET_NAMES
    )
    return (
        bin_counts.withColumn("part", (q - p) * log(q / p))
        .groupBy("feature")
        .agg(
            *missing_counts,
            count("*").alias("bin_count"),
            F.sum("part").alias("drift_score"),
            least(*map(F.sum, _DATASET_NAMES)).alias("smaller_side"),
        )
        .filter("smaller_side > 0")
        .drop("smaller_side")
    )
