"""Video-level features, computed once per video rather than per snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide.functions.metrics import channel_age_days
from viewtide.functions.numbers import duration_seconds
from viewtide.functions.text import clean_text, tag_count, title_length
from viewtide.functions.times import parse_utc
from viewtide.operators.rows import with_column_evaluated_once
from viewtide.schemas import COMMENT_COLUMNS

# Text columns to clean, and numeric columns where a missing value means 0.
CLEANED_COLUMNS = (
    "title",
    "description",
    "tags",
    "channel_keywords",
    "topic_categories",
)
ZERO_FILLED_COLUMNS = (*COMMENT_COLUMNS, "favorite_count", "channel_video_count")


def parse_and_filter_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Parse a timestamp string column in place and drop rows where it is null or invalid."""
    return with_column_evaluated_once(df, column, parse_utc(column)).filter(
        col(column).isNotNull()
    )


def filter_published_videos(videos: DataFrame) -> DataFrame:
    """Return videos with a valid ``published_at``, parsed as a timestamp."""
    return parse_and_filter_timestamps(videos, "published_at")


def with_clean_text(videos: DataFrame) -> DataFrame:
    """Clean the five text columns in place and add ``title_length`` and ``tag_count``."""
    cleaned = videos.withColumns({name: clean_text(name) for name in CLEANED_COLUMNS})
    return cleaned.withColumns(
        {"title_length": title_length("title"), "tag_count": tag_count("tags")}
    )


def with_time_features(videos: DataFrame) -> DataFrame:
    """Parse both publication timestamps in place and add ``channel_age_days`` and ``duration_seconds``."""
    parsed = videos.withColumns(
        {name: parse_utc(name) for name in ("published_at", "channel_published_at")}
    )
    return parsed.withColumns(
        {
            "channel_age_days": channel_age_days(
                "published_at", "channel_published_at"
            ),
            "duration_seconds": duration_seconds("duration"),
        }
    )


def fill_numeric_defaults(videos: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in the columns whose stored default is 0."""
    return videos.fillna(0, subset=list(ZERO_FILLED_COLUMNS))


def build_video_features(videos: DataFrame) -> DataFrame:
    """Build all video-level columns of the feature table except the labels."""
    return fill_numeric_defaults(with_time_features(with_clean_text(videos)))
