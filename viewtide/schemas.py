"""Explicit schemas for the inputs and the store. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT, FLAG = StringType(), BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, INSTANT = DateType(), TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The catalogue: one row per video, with channel and comment attributes as first observed.
# Timestamps and durations are stored as the raw source strings.
VIDEOS = make_struct(
    video_id=TEXT,
    published_at=TEXT,
    channel_id=TEXT,
    title=TEXT,
    description=TEXT,
    channel_title=TEXT,
    subscriber_count=LONG,
    channel_published_at=TEXT,
    channel_country=TEXT,
    channel_video_count=LONG,
    channel_keywords=TEXT,
    channel_topic_categories=TEXT,
    avg_comment_sentiment=DOUBLE,
    comment_sentiment_std=DOUBLE,
    avg_top_comment_replies=DOUBLE,
    thumbnail_url=TEXT,
    tags=TEXT,
    category_id=TEXT,
    topic_categories=TEXT,
    license=TEXT,
    live_broadcast_content=TEXT,
    default_language=TEXT,
    default_audio_language=TEXT,
    is_embeddable=FLAG,
    made_for_kids=FLAG,
    favorite_count=LONG,
    duration=TEXT,
    definition=TEXT,
    caption=TEXT,
    licensed_content=FLAG,
    added_at=TEXT,
)

CHANNEL_COLUMNS = (
    "subscriber_count",
    "channel_published_at",
    "channel_country",
    "channel_video_count",
    "channel_keywords",
    "channel_topic_categories",
)
COMMENT_COLUMNS = (
    "avg_comment_sentiment",
    "comment_sentiment_std",
    "avg_top_comment_replies",
)

# The history: one row per observation ("snapshot") of a video's cumulative counts. It has no primary key.
SNAPSHOTS = make_struct(
    video_id=TEXT,
    fetch_timestamp=TEXT,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
)

COUNT_COLUMNS = ("view_count", "like_count", "comment_count")

# Item schemas for the five landed API feeds. Counters arrive as strings.
_TOPICS = make_struct(topicCategories=ArrayType(TEXT))

CHART_ITEM = make_struct(id=TEXT)
VIDEO_ITEM = make_struct(
    id=TEXT,
    snippet=make_struct(
        publishedAt=TEXT,
        channelId=TEXT,
        title=TEXT,
        description=TEXT,
        channelTitle=TEXT,
        thumbnails=make_struct(high=make_struct(url=TEXT)),
        tags=ArrayType(TEXT),
        categoryId=TEXT,
        liveBroadcastContent=TEXT,
        defaultLanguage=TEXT,
        defaultAudioLanguage=TEXT,
    ),
    contentDetails=make_struct(
        duration=TEXT, definition=TEXT, caption=TEXT, licensedContent=FLAG
    ),
    status=make_struct(license=TEXT, embeddable=FLAG, madeForKids=FLAG),
    topicDetails=_TOPICS,
    statistics=make_struct(favoriteCount=TEXT),
)
CHANNEL_ITEM = make_struct(
    id=TEXT,
    statistics=make_struct(subscriberCount=TEXT, videoCount=TEXT),
    snippet=make_struct(publishedAt=TEXT, country=TEXT),
    brandingSettings=make_struct(channel=make_struct(keywords=TEXT)),
    topicDetails=_TOPICS,
)
COMMENT_ITEM = make_struct(
    snippet=make_struct(
        totalReplyCount=LONG,
        topLevelComment=make_struct(snippet=make_struct(textOriginal=TEXT)),
    )
)
COUNTER_ITEM = make_struct(
    id=TEXT, statistics=make_struct(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT)
)


def _build_response_schema(
    item_schema: StructType, **request_fields: DataType
) -> StructType:
    return make_struct(
        response_id=LONG,
        poll_id=LONG,
        fetched_at=INSTANT,
        **request_fields,
        error=TEXT,
        items=ArrayType(item_schema)
    )


POLL_MARKERS = make_struct(poll_id=LONG, started_at=INSTANT, completed_at=INSTANT)

# The columns that the backfill uses from the two legacy CSV exports, read as raw strings.
LEGACY_MASTER = make_struct(
    line_no=LONG,
    video_id=TEXT,
    title=TEXT,
    channel_id=TEXT,
    channel_title=TEXT,
    video_published_at=TEXT,
    category_id=TEXT,
    tags=TEXT,
    duration_seconds=TEXT,
    subscriber_count=TEXT,
)
LEGACY_DAILY = make_struct(
    line_no=LONG,
    fetch_date=TEXT,
    video_id=TEXT,
    view_count=TEXT,
    like_count=TEXT,
    comment_count=TEXT,
)

# Audit log and reject tables for the store's loads.
POLL_LOG = make_struct(
    poll_id=LONG,
    status=TEXT,
    known_count=LONG,
    trending_count=LONG,
    in_count=LONG,
    us_count=LONG,
    gb_count=LONG,
    jp_count=LONG,
    br_count=LONG,
    new_count=LONG,
    tracked_count=LONG,
    videos_saved=LONG,
    snapshots_saved=LONG,
)
FEED_REJECTS = make_struct(
    feed=TEXT,
    response_id=LONG,
    position=INT,
    poll_id=LONG,
    reason=TEXT,
    fatal=FLAG,
    evidence=TEXT,
)
LEGACY_REJECTS = make_struct(export=TEXT, line_no=LONG, reason=TEXT, evidence=TEXT)

TABLES = {
    "videos": VIDEOS,
    "video_statistics": SNAPSHOTS,
    "poll_markers": POLL_MARKERS,
    "chart_responses": _build_response_schema(CHART_ITEM, region=TEXT),
    "video_responses": _build_response_schema(VIDEO_ITEM),
    "channel_responses": _build_response_schema(CHANNEL_ITEM),
    "comment_responses": _build_response_schema(COMMENT_ITEM, video_id=TEXT),
    "counter_responses": _build_response_schema(COUNTER_ITEM),
    "landing_lines": make_struct(line_id=LONG, feed=TEXT, raw_line=TEXT),
    "legacy_master": LEGACY_MASTER,
    "legacy_daily": LEGACY_DAILY,
    "sentiment_lexicon": make_struct(token=TEXT, valence=DOUBLE, kind=TEXT),
}
