"""Discovery of ids to fetch from chart entries, and batching of those ids into API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, ceil, col, count, lit, md5, when

from viewtide.feeds.charts import region_bit
from viewtide.feeds.responses import CHANNELS, COMMENTS, COUNTERS, VIDEOS
from viewtide.operators.ordered import with_row_number
from viewtide.operators.rows import union_all
from viewtide.sources.scratch import stage

# Maximum number of ids the API accepts per request.
IDS_PER_REQUEST = {VIDEOS: 50, CHANNELS: 50, COMMENTS: 1, COUNTERS: 50}


def get_trending_ids(entries: DataFrame) -> DataFrame:
    """Return the distinct ids of videos on any chart."""
    return entries.select("video_id").distinct()


def get_new_video_ids(trending_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the ids of trending videos that are not yet stored. Only these need details and comments fetched."""
    return trending_ids.join(known_ids, "video_id", "left_anti")


def get_tracked_video_ids(known_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Return the ids of videos whose counters are fetched. Stored videos stay tracked after leaving the charts."""
    return known_ids.select("video_id").union(new_ids.select("video_id"))


def get_distinct_channel_ids(details: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Return the distinct channel ids referenced by the ``details`` of new videos."""
    video_channels = details.select("video_id", "channel_id").distinct()
    return (
        video_channels.join(new_ids, "video_id", "left_semi")
        .select("channel_id")
        .distinct()
    )


def build_fetch_requests(
    entries: DataFrame, details: DataFrame, known_ids: DataFrame
) -> DataFrame:
    """Return one row per ``feed`` and ``id`` to fetch, batched into maximum-size requests numbered from 1.

    Ids are batched in MD5 digest order, which is deterministic and distributes them evenly across
    tasks even when they share a common prefix.
    """
    new_ids = stage(get_new_video_ids(get_trending_ids(entries), known_ids))
    ids_by_feed = {
        VIDEOS: new_ids,
        CHANNELS: get_distinct_channel_ids(details, new_ids),
        COMMENTS: new_ids,
        COUNTERS: get_tracked_video_ids(known_ids, new_ids),
    }
    queue = union_all(
        ids.toDF("id").withColumns(
            {"feed": lit(feed.name), "batch_size": lit(IDS_PER_REQUEST[feed])}
        )
        for feed, ids in ids_by_feed.items()
    )
    digest = md5("id")
    queue = with_row_number(
        queue, "place", by=["feed"], order=[digest, "id"], block=digest.substr(1, 3)
    )
    return queue.select(
        "feed", ceil(col("place") / col("batch_size")).alias("request_no"), "id"
    )


def classify_tracked_videos(entries: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Assign a ``state`` to every video that has charted or is in ``known_ids``. Only 'new' videos need details."""
    chart_stats = (
        entries.groupBy("video_id", "poll_id")
        .agg(bit_or(region_bit()).alias("regions"))
        .groupBy("video_id")
        .agg(
            count("*").alias("poll_count"),
            bit_count(bit_or("regions")).cast("long").alias("region_count"),
            F.min("poll_id").alias("first_poll_id"),
        )
    )
    state = (
        when(col("is_known").isNull(), "new")
        .when(col("first_poll_id").isNull(), "known_idle")
        .otherwise("known_trending")
    )
    return (
        chart_stats.join(
            known_ids.select("video_id", lit(True).alias("is_known")),
            "video_id",
            "full",
        )
        .select(
            "video_id",
            state.alias("state"),
            "poll_count",
            "region_count",
            "first_poll_id",
        )
        .fillna(0, subset=["poll_count", "region_count"])
    )
