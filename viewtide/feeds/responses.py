"""Definitions of the five feeds, and validation of their responses and items."""

from dataclasses import dataclass
from functools import cache, reduce
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    lit,
    posexplode,
    to_json,
    when,
)

from viewtide.functions.numbers import is_counter
from viewtide.operators.rows import (
    dedupe_salt,
    dedupe_stream,
    union_all,
    with_column_evaluated_once,
)
from viewtide.operators.skew import join_dimension
from viewtide.schemas import TABLES
from viewtide.sources.poll_ranges import ResponseTable, compute_poll_spans
from viewtide.sources.tables import Tables


@dataclass(frozen=True)
class Feed:
    """The source table and validation rules for one response type. Fields are dotted paths within an item."""

    name: str
    table: str
    required: tuple[str, ...]
    counters: tuple[str, ...] = ()
    page_size: int | None = None
    failure_aborts_poll: bool = False
    defect_aborts_poll: bool = False


CHARTS = Feed("charts", "chart_responses", required=("id",), page_size=50)
VIDEOS = Feed(
    "videos",
    "video_responses",
    required=(
        "id",
        "snippet.publishedAt",
        "snippet.channelId",
        "snippet.title",
        "snippet.description",
        "snippet.channelTitle",
        "snippet.thumbnails",
        "snippet.categoryId",
        "snippet.liveBroadcastContent",
        "contentDetails.duration",
        "contentDetails.definition",
        "contentDetails.caption",
        "contentDetails.licensedContent",
        "status.license",
        "status.embeddable",
        "statistics",
    ),
    counters=("statistics.favoriteCount",),
    defect_aborts_poll=True,
)
CHANNELS = Feed(
    "channels",
    "channel_responses",
    required=("id", "statistics", "snippet"),
    counters=("statistics.subscriberCount", "statistics.videoCount"),
    failure_aborts_poll=True,
    defect_aborts_poll=True,
)
COMMENTS = Feed(
    "comments",
    "comment_responses",
    required=("snippet.topLevelComment.snippet.textOriginal",),
    page_size=20,
)
COUNTERS = Feed(
    "counters",
    "counter_responses",
    required=("id", "statistics"),
    counters=(
        "statistics.viewCount",
        "statistics.likeCount",
        "statistics.commentCount",
    ),
    failure_aborts_poll=True,
    defect_aborts_poll=True,
)
FEEDS = (CHARTS, VIDEOS, CHANNELS, COMMENTS, COUNTERS)

ResponsesByFeed = dict[Feed, DataFrame]


def read_feeds(tables: Tables, polls: DataFrame | None = None) -> ResponsesByFeed:
    """Read the responses of all five feeds. If ``polls`` is given, prune the folders of other poll ranges."""
    response_tables = {
        feed: ResponseTable(tables.spark, tables.path(feed.table), TABLES[feed.table])
        for feed in FEEDS
    }
    if polls is None or not any(
        table.has_ranges() for table in response_tables.values()
    ):
        return {feed: tables.read(feed.table) for feed in FEEDS}
    spans = compute_poll_spans(polls)
    return {feed: table.read(spans) for feed, table in response_tables.items()}


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Streaming state never expires, because a duplicate may arrive days late."""
    if responses.isStreaming:
        return dedupe_stream(responses.select("*", dedupe_salt()), ["response_id"])
    return responses.dropDuplicates(["response_id"])


def deduplicate_successful_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate successful responses. Duplicates are identical, so failures can be filtered at the scan."""
    return deduplicate_responses(responses.filter(col("error").isNull()))


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``df`` with ``keys`` on all columns of ``keys``."""
    return join_dimension(df, keys, keys.columns, "left_semi")


def first_page_items(feed: Feed) -> Column:
    """Return the first ``page_size`` items of a ranked feed, or all items if the feed has no page size."""
    return F.slice("items", 1, feed.page_size) if feed.page_size else col("items")


def item_reject_reason(feed: Feed, item: Column) -> Column:
    """Return an item's reject reason, 'missing_field' or 'bad_counter', or null if it is valid."""

    def get_field(path: str) -> Column:
        return reduce(getitem, path.split("."), item)

    has_missing_field = reduce(
        or_, (get_field(path).isNull() for path in feed.required)
    )
    has_bad_counter = reduce(
        or_, (~is_counter(get_field(path)) for path in feed.counters), lit(False)
    )
    return when(has_missing_field, "missing_field").when(has_bad_counter, "bad_counter")


# Cached because building these expressions takes hundreds of JVM calls, and a stream needs them for every micro-batch.
@cache
def _item_column_reject_reason(feed: Feed) -> Column:
    return item_reject_reason(feed, col("item"))


@cache
def page_is_sound(feed: Feed) -> Column:
    """Check that a response succeeded and that all items on its first page are valid."""
    return col("error").isNull() & forall(
        first_page_items(feed), lambda item: item_reject_reason(feed, item).isNull()
    )


def extract_valid_items(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per valid ``item`` of each successful response, with its 1-based ``position``."""
    items = explode_items(
        responses.filter(col("error").isNull()), first_page_items(feed)
    )
    # Filtering on the fields directly would make the optimizer infer a constraint for every subset of their later aliases.
    return (
        with_column_evaluated_once(items, "defect", _item_column_reject_reason(feed))
        .filter("defect IS NULL")
        .drop("error", "defect")
    )


def extract_rejects(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per failed response (at position 0) and per invalid item, with the error or item JSON."""
    items = explode_items(responses, _items_to_validate(feed))
    return items.select(*_reject_columns(feed)).filter("reason IS NOT NULL")


@cache
def _items_to_validate(feed: Feed) -> Column:
    """Return the first-page items, or a single null for a failed response so that it is reported exactly once."""
    return when(col("error").isNotNull(), array(lit(None))).otherwise(
        first_page_items(feed)
    )


@cache
def _reject_columns(feed: Feed) -> tuple[Column, ...]:
    failed = col("error").isNotNull()
    return (
        lit(feed.name).alias("feed"),
        col("response_id"),
        when(failed, 0).otherwise(col("position")).alias("position"),
        col("poll_id"),
        when(failed, "failed")
        .otherwise(_item_column_reject_reason(feed))
        .alias("reason"),
        when(failed, feed.failure_aborts_poll)
        .otherwise(feed.defect_aborts_poll)
        .alias("fatal"),
        coalesce("error", to_json("item")).alias("evidence"),
    )


def split_valid_and_rejected(
    responses: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid items and rejects."""
    return extract_valid_items(responses, feed), extract_rejects(responses, feed)


def extract_all_rejects(responses_by_feed: ResponsesByFeed) -> DataFrame:
    """Union the rejects of every feed. Deduplication runs last so that only rejected rows are shuffled."""
    return union_all(
        extract_rejects(responses, feed)
        for feed, responses in responses_by_feed.items()
    ).distinct()


def explode_items(responses: DataFrame, items: Column) -> DataFrame:
    """Explode the given array into one row per ``item`` with its 1-based ``position``, and drop the ``items`` column."""
    exploded = responses.select("*", posexplode(items).alias("position", "item"))
    return exploded.withColumn("position", col("position") + 1).drop("items")
