"""Queries over the raw feed responses in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.feeds import charts, comments, discovery, flatten
from viewtide.feeds.polls import PollBatch, find_unfinished_polls
from viewtide.feeds.responses import read_feeds
from viewtide.operators.rows import union_all
from viewtide.sources.tables import Tables


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked top 50 entries of every valid chart for the five polled regions."""
    return charts.chart_entries(Tables(spark, data_dir).read("chart_responses"))


def discover_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every video id to track, classified as new, known and trending, or known and idle."""
    return discovery.classify_tracked_videos(
        chart_entries(spark, data_dir), Tables(spark, data_dir).videos
    )


def plan_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids to fetch from each feed into API requests, in full batches."""
    entries = chart_entries(spark, data_dir)
    details = flatten_video_details(spark, data_dir)
    return discovery.build_fetch_requests(
        entries, details, Tables(spark, data_dir).videos
    )


def flatten_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid video detail item into the catalogue's columns."""
    return flatten.extract_video_details(
        Tables(spark, data_dir).read("video_responses")
    )


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values of the six channel attributes for each poll and channel."""
    return flatten.build_channel_lookup(
        Tables(spark, data_dir).read("channel_responses")
    )


def flatten_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid counter item into a snapshot row."""
    return flatten.extract_counter_snapshots(
        Tables(spark, data_dir).read("counter_responses")
    ).drop("fetched_at")


def score_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment score between -1 and 1 for each top comment."""
    tables = Tables(spark, data_dir)
    return comments.score_top_comments(tables.read("comment_responses"), tables.lexicon)


def comment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment, sentiment spread and mean reply count over each comment response's top threads."""
    tables = Tables(spark, data_dir)
    return comments.compute_comment_metrics(
        tables.read("comment_responses"), tables.lexicon
    )


def ingest_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and return the log row for each poll, including unfinished polls."""
    tables = Tables(spark, data_dir)
    markers = tables.read("poll_markers")
    responses_by_feed = read_feeds(tables)
    batch = PollBatch(markers, responses_by_feed, tables.videos)
    return union_all(
        [
            batch.ingest_counts(batch.snapshots(), tables.videos.count()),
            find_unfinished_polls(markers, responses_by_feed),
        ]
    )
