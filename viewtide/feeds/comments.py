"""Sentiment scores and summary metrics for a video's most relevant comment threads."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    rint,
    sqrt,
    when,
)

from viewtide.feeds.responses import (
    COMMENTS,
    deduplicate_responses,
    first_page_items,
    page_is_sound,
    extract_valid_items,
)
from viewtide.feeds.sentiment import score_sentiment
from viewtide.operators.skew import repartition_if_small

_COMMENT_TEXT_PATH = "item.snippet.topLevelComment.snippet.textOriginal"
_REPLY_COUNT_PATH = "item.snippet.totalReplyCount"
_FIXED_POINT_SCALE = 10_000


def extract_top_comments(
    responses: DataFrame, k: int = COMMENTS.page_size
) -> DataFrame:
    """Extract ``text`` and ``replies`` from each response's first ``k`` threads, skipping those without text."""
    return extract_valid_items(
        _deduplicate_pages(responses), replace(COMMENTS, page_size=k)
    ).select("response_id", "position", "video_id", *_thread_columns())


def score_top_comments(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the sentiment ``score`` of each comment returned by ``extract_top_comments``."""
    return score_sentiment(extract_top_comments(responses).drop("replies"), lexicon)


def compute_comment_metrics(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute ``thread_count`` and the catalogue's three comment columns for each response.

    All metrics are 0 if the response failed, is empty, or has any top thread with missing text.
    """
    return aggregate_page_metrics(_deduplicate_pages(responses), lexicon)


def aggregate_page_metrics(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate comment metrics for deduplicated responses. No shuffle is needed if they are partitioned by any id column."""
    key_cols = ["response_id", "poll_id", "video_id"]
    valid_items = when(page_is_sound(COMMENTS), first_page_items(COMMENTS))
    # The outer explode keeps an invalid response as one null thread, which scores 0 and has no replies.
    threads = pages.select(
        *key_cols, posexplode_outer(valid_items).alias("position", "item")
    )
    threads = threads.select(*key_cols, "position", *_thread_columns())
    return (
        score_sentiment(threads, lexicon)
        .groupBy(*key_cols)
        .agg(
            count("position").alias("thread_count"),
            avg_comment_sentiment("score").alias("avg_comment_sentiment"),
            comment_sentiment_std("score").alias("comment_sentiment_std"),
            avg_top_comment_replies("replies").alias("avg_top_comment_replies"),
        )
    )


def avg_comment_sentiment(score_col: str) -> Column:
    """Return the mean of four-decimal scores, rounded half to even to four decimal places."""
    return _from_fixed_point(avg(_to_fixed_point(score_col)))


def comment_sentiment_std(score_col: str) -> Column:
    """Return the population standard deviation of four-decimal scores, rounded the same way as the mean."""
    scaled = _to_fixed_point(score_col)
    n = count(score_col)
    return _from_fixed_point(
        sqrt(n * F.sum(scaled * scaled) - F.sum(scaled) * F.sum(scaled)) / n
    )


def avg_top_comment_replies(replies_col: str) -> Column:
    """Return the mean reply count, rounded half to even to two decimal places."""
    return bround(avg(col(replies_col).cast("decimal(23,4)")), 2).cast("double")


def _deduplicate_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate responses. Scoring and aggregation reuse the resulting partitioning, avoiding another shuffle."""
    return repartition_if_small(deduplicate_responses(responses), "response_id")


def _thread_columns() -> list[Column]:
    return [
        coalesce(_REPLY_COUNT_PATH, lit(0)).alias("replies"),
        col(_COMMENT_TEXT_PATH).alias("text"),
    ]


def _to_fixed_point(score_col: str) -> Column:
    """Convert a score to a fixed-point integer, so sums are exact and rounding ties are detected correctly."""
    return rint(col(score_col) * _FIXED_POINT_SCALE).cast("long")


def _from_fixed_point(scaled: Column) -> Column:
    return rint(scaled).cast("long") / _FIXED_POINT_SCALE
