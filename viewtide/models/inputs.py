"""Feature extraction from raw catalogue rows, using only data available when a video is first seen."""

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log, log1p, nullifzero, when

from viewtide.functions.metrics import length_band
from viewtide.functions.numbers import duration_seconds
from viewtide.functions.text import (
    clean_text,
    corpus_line,
    tag_count,
    title_length,
    words,
)
from viewtide.functions.times import (
    parse_utc,
    utc_day,
    utc_hour,
    week_start,
    whole_days_between,
)


class VideoInputs(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that derives features from the ``SOURCES`` columns.

    ``LEVELS`` are the categorical features (string or null) and ``NUMBERS`` the numeric ones (finite or null).
    """

    # Maps each feature to the catalogue columns it is derived from.
    LEVELS = {
        "category_id": ["category_id"],
        "channel_country": ["channel_country"],
        "length_band": ["duration"],
        "part_of_day": ["published_at"],
        "publish_week": ["published_at"],
    }
    NUMBERS = {
        "log_subscribers": ["subscriber_count"],
        "log_channel_videos": ["channel_video_count"],
        "log_channel_age": ["channel_published_at", "published_at"],
        "sentiment": ["avg_comment_sentiment"],
        "log_days_unnoticed": ["added_at", "published_at"],
        "log_title_length": ["title"],
        "log_tag_count": ["tags"],
    }
    SOURCES = sorted(set().union(*LEVELS.values(), *NUMBERS.values()))

    def _transform(self, videos: DataFrame) -> DataFrame:
        parsed = videos.withColumns(
            {
                "published": parse_utc("published_at"),
                "seconds": duration_seconds("duration"),
            }
        )
        ingestion_lag_days = greatest(
            whole_days_between("published", parse_utc("added_at")), lit(0)
        )
        return parsed.withColumns(
            {
                "length_band": length_band("seconds"),
                "part_of_day": floor(utc_hour("published") / 2).cast("string"),
                # The publish week controls for the lower peaks of videos that are still recent at training time.
                "publish_week": week_start(utc_day("published")).cast("string"),
                # The stored default of 0 means unknown, and its logarithm is null.
                "log_subscribers": log("subscriber_count"),
                "log_channel_videos": log("channel_video_count"),
                "log_channel_age": log1p(
                    whole_days_between(parse_utc("channel_published_at"), "published")
                ),
                "sentiment": when(
                    F.abs("avg_comment_sentiment") <= 1,
                    nullifzero("avg_comment_sentiment"),
                ),
                "log_days_unnoticed": log1p(ingestion_lag_days / 30),
                "log_title_length": log1p(title_length(clean_text("title"))),
                "log_tag_count": log1p(tag_count(clean_text("tags"))),
            }
        )


class CorpusWords(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that tokenizes a catalogue row's cleaned title and tags into a ``words`` column."""

    def _transform(self, videos: DataFrame) -> DataFrame:
        return videos.withColumn(
            "words", words(corpus_line(clean_text("title"), clean_text("tags")))
        )
