"""Additive feature attribution for trend scores.

The model's estimate is a sum of one term per feature, and the probability is a logistic function of that sum.
A feature's contribution is its term's deviation from the training mean, multiplied by the secant slope between
the mean estimate and this video's. The contributions therefore sum exactly to the difference from the baseline.
"""

import json
import logging
import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, inline, lit, struct, when

from viewtide import schemas
from viewtide.models.inputs import VideoInputs
from viewtide.models.outcomes import TrendModel
from viewtide.models.training import is_held_out
from viewtide.sources import files
from viewtide.sources.scratch import stage

log = logging.getLogger(__name__)

_INPUT_SOURCES = VideoInputs.LEVELS | VideoInputs.NUMBERS


def explain_trend_scores(model: TrendModel, examples: DataFrame) -> DataFrame:
    """Return one row per example and catalogue column, with its ``contribution`` to a trained model's probability.

    The columns, ranked by mean absolute contribution, are also saved as the model's ``importance.json``.
    """
    pipeline = model.load()
    scoring_pipeline = PipelineModel(
        [step for step in pipeline.stages if not isinstance(step, VideoInputs)]
    )
    scored = scoring_pipeline.transform(VideoInputs().transform(examples)).withColumn(
        "held_out", is_held_out()
    )
    scored = stage(
        scored.select(
            "video_id", "held_out", "estimate", "probability", *_INPUT_SOURCES
        )
    )
    terms = stage(
        scored.drop(*_INPUT_SOURCES).join(
            _compute_input_terms(scoring_pipeline, scored), "video_id"
        )
    )
    means = (
        terms.filter("NOT held_out")
        .agg(*(avg(name).alias(name) for name in ("estimate", *_INPUT_SOURCES)))
        .first()
    )
    base_probability, base_slope = _get_probability_and_slope(pipeline, means.estimate)

    estimate_delta = col("estimate") - lit(means.estimate)
    slope = when(
        F.abs(estimate_delta) > 1e-7,
        (col("probability") - base_probability) / estimate_delta,
    ).otherwise(base_slope)

    def build_contribution(column: str) -> Column:
        source_counts = {
            name: len(sources)
            for name, sources in _INPUT_SOURCES.items()
            if column in sources
        }
        term_delta = sum(
            (
                (col(name) - (means[name] or 0)) / n_sources
                for name, n_sources in source_counts.items()
            ),
            lit(0.0),
        )
        return struct(
            lit(column).alias("input_column"),
            (slope * term_delta).alias("contribution"),
        )

    contributions = array(
        *(
            build_contribution(column)
            for column in schemas.VIDEOS.names
            if column != "video_id"
        )
    )
    explanations = terms.select(
        "video_id",
        "probability",
        lit(base_probability).alias("base_probability"),
        inline(contributions),
    )
    importance = (
        explanations.groupBy("input_column").agg(avg(F.abs("contribution"))).collect()
    )
    report = json.dumps(dict(sorted(importance, key=lambda row: (-row[1], row[0]))))
    files.write_text(examples.sparkSession, f"{model.folder}/importance.json", report)
    log.info("mean absolute contributions to the trend score: %s", report)
    return explanations.select(
        "video_id", "input_column", "probability", "base_probability", "contribution"
    )


def _compute_input_terms(
    scoring_pipeline: PipelineModel, scored: DataFrame
) -> DataFrame:
    """Compute each feature's additive term, up to a constant, by scoring with all other features set to null."""
    variants = scored.select(
        "video_id", *_INPUT_SOURCES, explode(lit(list(_INPUT_SOURCES))).alias("input")
    )
    masked = variants.withColumns(
        {name: when(col("input") == name, col(name)) for name in _INPUT_SOURCES}
    )
    term_columns = (
        F.max(when(col("input") == name, col("estimate"))).alias(name)
        for name in _INPUT_SOURCES
    )
    return scoring_pipeline.transform(masked).groupBy("video_id").agg(*term_columns)


def _get_probability_and_slope(
    pipeline: PipelineModel, estimate: float | None
) -> tuple[float, float]:
    """Return the calibrated probability and its derivative, or the base rate and zero without training data."""
    if estimate is None:
        return TrendModel.BASE_RATE, 0.0
    calibration = pipeline.stages[-1]
    weight = float(calibration.coefficients[0])
    probability = 0.5 + 0.5 * math.tanh((calibration.intercept + weight * estimate) / 2)
    return probability, weight * probability * (1 - probability)
