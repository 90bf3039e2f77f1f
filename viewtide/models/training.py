"""Shared workflow for supervised models: train/test split, fit, save, reload and evaluate."""

import json
import logging
from abc import ABC, abstractmethod

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, dayofmonth, lit, stddev_pop

from viewtide.functions.times import parse_utc, utc_day
from viewtide.sources import files
from viewtide.sources.scratch import stage

log = logging.getLogger(__name__)

_HASH_BUCKETS = 1024
# The ridge penalty, expressed as a number of pseudo-observations with zero effect. It only matters for rare categories.
_PRIOR_EXAMPLES = 5


class SupervisedModel(ABC):
    """A model that lives in ``folder``: its pipeline in ``model``, its held-out scores in ``quality.json``."""

    # The label column, and the columns that ``train`` returns in addition to ``video_id`` and ``held_out``.
    LABEL: str
    OUTPUTS: tuple[str, ...]
    # SQL for the fallback prediction used when the training set is empty.
    UNTRAINED: str

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def stages(self, train_df: DataFrame) -> list:
        """Build the pipeline stages from raw columns to the prediction, given the training set."""

    @abstractmethod
    def quality(self, predictions: DataFrame) -> DataFrame:
        """Return a small DataFrame of evaluation metrics for the held-out predictions."""

    def train(self, examples: DataFrame) -> DataFrame:
        """Fit on the labelled examples that are not held out, then predict for all examples with the saved model.

        Fails if the folder already contains a model.
        """
        examples = stage(examples.withColumn("held_out", is_held_out()))
        train_df = examples.filter(~col("held_out") & col(self.LABEL).isNotNull())
        stages = (
            [build_sql_stage(self.UNTRAINED)]
            if train_df.isEmpty()
            else self.stages(train_df)
        )
        Pipeline(stages=stages).fit(train_df).save(f"{self.folder}/model")

        predictions = stage(
            self.predict(examples).select("video_id", "held_out", *self.OUTPUTS)
        )
        report = json.dumps(
            [row.asDict() for row in self.quality(predictions).collect()]
        )
        files.write_text(examples.sparkSession, f"{self.folder}/quality.json", report)
        log.info("held-out quality of the %s model: %s", self.LABEL, report)
        return predictions

    def predict(self, df: DataFrame) -> DataFrame:
        """Apply the saved pipeline, including feature preprocessing. Each row is scored independently."""
        return self.load().transform(df)

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/model")


def is_held_out() -> Column:
    """Return whether a video is in the test set, i.e. was published on a day of the month divisible by five."""
    return coalesce(dayofmonth(utc_day(parse_utc("published_at"))) % 5 == 0, lit(False))


def build_sql_stage(*expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns defined by SQL expressions."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def build_scaling_stage(
    train_df: DataFrame, numeric_cols: list[str]
) -> tuple[SQLTransformer, list[str]]:
    """Return a stage that standardizes ``numeric_cols`` using training set statistics, and the columns it adds.

    Standardizing lets one penalty suit all features. Nulls are imputed with the mean and flagged in an indicator column.
    """
    moments = train_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in numeric_cols)
    ).first()
    columns = {f"{name}_unknown": f"{name} IS NULL" for name in numeric_cols}
    for name, (mean, stddev) in zip(numeric_cols, moments):
        columns[f"{name}_scaled"] = (
            f"zeroifnull(({name} - {mean or 0}D) / {round(stddev or 0, 9) or 1}D)"
        )
    return build_sql_stage(
        *(f"{expression} AS {name}" for name, expression in columns.items())
    ), list(columns)


def build_ridge_stages(
    train_df: DataFrame,
    categorical_cols: list[str],
    numeric_cols: list[str],
    target_col: str,
) -> list:
    """Build the stages that add an ``estimate`` of ``target_col`` from a ridge regression fitted in a single pass.

    Hashing ``categorical_cols`` bounds the model's size and handles null or unseen categories.
    """
    return [
        FeatureHasher(
            inputCols=categorical_cols,
            outputCol="hashed_levels",
            numFeatures=_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "hashed_levels"], outputCol="inputs"),
        LinearRegression(
            featuresCol="inputs",
            labelCol=target_col,
            predictionCol="estimate",
            solver="normal",
            regParam=_PRIOR_EXAMPLES / train_df.count(),
            standardization=False,
        ),
    ]
