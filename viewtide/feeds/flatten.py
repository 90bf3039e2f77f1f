"""Flattening of nested video, channel and counter items into the store's schema, with its default values."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from viewtide.feeds.responses import (
    CHANNELS,
    COUNTERS,
    VIDEOS,
    deduplicate_successful_responses,
    extract_valid_items,
)
from viewtide.functions.numbers import counter
from viewtide.functions.text import pipe_join
from viewtide.functions.times import format_ingest_timestamp
from viewtide.operators.rows import dedupe_last
from viewtide.schemas import CHANNEL_COLUMNS


def flatten_videos(items: DataFrame) -> DataFrame:
    """Flatten video detail items into catalogue columns, leaving text values unchanged."""
    return items.select(*_video_columns())


@cache
def _video_columns() -> tuple[Column, ...]:
    return _build_flattened_columns(
        video_id="id",
        published_at="snippet.publishedAt",
        channel_id="snippet.channelId",
        title="snippet.title",
        description="snippet.description",
        channel_title="snippet.channelTitle",
        thumbnail_url="snippet.thumbnails.high.url",
        tags=pipe_join("item.snippet.tags"),
        category_id="snippet.categoryId",
        topic_categories=pipe_join("item.topicDetails.topicCategories"),
        license="status.license",
        live_broadcast_content="snippet.liveBroadcastContent",
        default_language="snippet.defaultLanguage",
        default_audio_language="snippet.defaultAudioLanguage",
        is_embeddable="status.embeddable",
        made_for_kids=coalesce("item.status.madeForKids", lit(False)),
        favorite_count=counter("item.statistics.favoriteCount"),
        duration="contentDetails.duration",
        definition="contentDetails.definition",
        caption="contentDetails.caption",
        licensed_content="contentDetails.licensedContent",
    )


def flatten_channels(items: DataFrame) -> DataFrame:
    """Flatten channel items into ``channel_id`` and the catalogue's six channel columns."""
    return items.select(*_channel_columns())


@cache
def _channel_columns() -> tuple[Column, ...]:
    return _build_flattened_columns(
        channel_id="id",
        subscriber_count=counter("item.statistics.subscriberCount"),
        channel_published_at="snippet.publishedAt",
        channel_country="snippet.country",
        channel_video_count=counter("item.statistics.videoCount"),
        channel_keywords=coalesce("item.brandingSettings.channel.keywords", lit("")),
        channel_topic_categories=pipe_join("item.topicDetails.topicCategories"),
    )


def flatten_statistics(items: DataFrame) -> DataFrame:
    """Flatten each counter item into a snapshot, timestamped with its response's fetch time."""
    return items.select(*_snapshot_columns())


@cache
def _snapshot_columns() -> tuple[Column, ...]:
    return _build_flattened_columns(
        video_id="id",
        fetch_timestamp=format_ingest_timestamp("fetched_at"),
        view_count=counter("item.statistics.viewCount"),
        like_count=counter("item.statistics.likeCount"),
        comment_count=counter("item.statistics.commentCount"),
    )


def _build_flattened_columns(**columns: str | Column) -> tuple[Column, ...]:
    """Return an ``item``'s lineage columns followed by ``columns``, each given as a nested field path or an expression.

    Building these takes hundreds of JVM calls, so callers cache them for reuse across micro-batches.
    """
    flattened = (
        (col(f"item.{source}") if isinstance(source, str) else source).alias(name)
        for name, source in columns.items()
    )
    return *map(col, ("response_id", "position", "poll_id", "fetched_at")), *flattened


def extract_video_details(responses: DataFrame) -> DataFrame:
    """Extract and flatten all valid items from the video feed. A video id may appear more than once."""
    return flatten_videos(
        extract_valid_items(deduplicate_successful_responses(responses), VIDEOS)
    )


def build_channel_lookup(responses: DataFrame) -> DataFrame:
    """Return one row per poll and channel, taking all values from the latest item for that channel."""
    # The aggregation also removes duplicate responses, so no separate deduplication shuffle is needed.
    channels = flatten_channels(extract_valid_items(responses, CHANNELS))
    latest_items = dedupe_last(
        channels, ["poll_id", "channel_id"], ["response_id", "position"]
    )
    return latest_items.select("poll_id", "channel_id", "fetched_at", *CHANNEL_COLUMNS)


def extract_counter_snapshots(responses: DataFrame) -> DataFrame:
    """Extract a snapshot from each valid item in the counter feed. Supports batch and streaming input."""
    return flatten_statistics(
        extract_valid_items(deduplicate_successful_responses(responses), COUNTERS)
    )
