"""Entry points that train each model on a directory of input tables and save it to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.features.table import (
    build_corpus,
    filter_corpus_videos,
    get_observed_video_ids,
)
from viewtide.feeds.polls import preview_new_videos
from viewtide.models import explanation, generation, growth, outcomes, text
from viewtide.sources.scratch import new_scratch_path, stage
from viewtide.sources.tables import Tables


def _load_outcome_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return outcomes.build_outcome_examples(tables.videos, tables.snapshots)


def train_will_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's probability of trending from the data available when it is first seen."""
    return outcomes.TrendModel(new_scratch_path(spark, "trend-model")).train(
        _load_outcome_examples(spark, data_dir)
    )


def explain_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue column's contribution to each video's predicted probability of trending."""
    model = outcomes.TrendModel(new_scratch_path(spark, "trend-model"))
    examples = _load_outcome_examples(spark, data_dir)
    model.train(examples)
    return explanation.explain_trend_scores(model, examples)


def train_performance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's performance bucket from the data available when it is first seen."""
    return outcomes.BucketModel(new_scratch_path(spark, "bucket-model")).train(
        _load_outcome_examples(spark, data_dir)
    )


def train_days_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's days to peak from the data available when it is first seen."""
    return outcomes.DaysToPeakModel(new_scratch_path(spark, "days-model")).train(
        _load_outcome_examples(spark, data_dir)
    )


def score_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of trending for each newly polled video, using a model trained on the stored videos."""
    model = outcomes.TrendModel(new_scratch_path(spark, "trend-model"))
    model.train(_load_outcome_examples(spark, data_dir))
    return model.score(
        preview_new_videos(Tables(spark, data_dir)),
        new_scratch_path(spark, "trend-scores"),
    )


def forecast_week_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's views after one week from its first two days."""
    tables = Tables(spark, data_dir)
    examples = growth.build_forecast_examples(tables.videos, tables.snapshots)
    return growth.WeekViewsModel(new_scratch_path(spark, "week-views-model")).train(
        examples
    )


def growth_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into four clusters by their two-week growth curve, ordered from slowest to fastest early growth."""
    tables = Tables(spark, data_dir)
    return growth.cluster_shapes(
        growth.compute_growth_shapes(tables.videos, tables.snapshots)
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's category from its title and tags, including for videos without a category."""
    examples = Tables(spark, data_dir).videos.select(
        "video_id", "published_at", "title", "tags", "category_id"
    )
    return text.CategoryModel(new_scratch_path(spark, "category-model")).train(examples)


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of the title and tag corpus and each video's topic distribution."""
    tables = Tables(spark, data_dir)
    return text.corpus_topics(build_corpus(tables.videos, tables.snapshots))


def generate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a title and tags in the style of the corpus for each video that has no valid snapshot yet."""
    tables = Tables(spark, data_dir)
    corpus_videos = stage(
        filter_corpus_videos(tables.videos, tables.snapshots).select(
            "video_id", "category_id", *generation.FIELDS
        )
    )
    markov_chain = generation.write_markov_chain(
        corpus_videos, new_scratch_path(spark, "word-chain")
    )
    new_videos = tables.videos.select("video_id", "category_id").join(
        get_observed_video_ids(tables.snapshots), "video_id", "left_anti"
    )
    return generation.suggest_texts(markov_chain, stage(new_videos))
