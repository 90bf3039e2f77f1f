"""Compute the store updates for a batch of finished polls.

Polls apply in ``poll_id`` order, but do not need to be processed sequentially. The only state carried
between polls is the set of stored videos, and a video is inserted by the first poll that has both a
chart entry and details for it, which reduces to a minimum ``poll_id`` per video.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    percentile_approx,
    size,
    when,
)

from viewtide import schemas
from viewtide.feeds.charts import REGIONS, extract_top_chart_entries
from viewtide.feeds.comments import aggregate_page_metrics
from viewtide.feeds.flatten import (
    build_channel_lookup,
    flatten_statistics,
    flatten_videos,
)
from viewtide.feeds.responses import (
    CHANNELS,
    CHARTS,
    COMMENTS,
    COUNTERS,
    VIDEOS,
    Feed,
    ResponsesByFeed,
    extract_all_rejects,
    deduplicate_successful_responses,
    read_feeds,
    filter_by_keys,
    extract_valid_items,
)
from viewtide.functions.times import format_ingest_timestamp
from viewtide.operators.probe import rows_with_keys
from viewtide.operators.rows import dedupe_first, dedupe_last, union_all
from viewtide.operators.skew import join_dimension, repartition_if_small
from viewtide.session import get_shuffle_partitions
from viewtide.sources.overlap import run_concurrently
from viewtide.sources.scratch import stage, stage_with_metrics
from viewtide.sources.tables import Tables

_REGION_COUNT_COLUMNS = {region: f"{region.lower()}_count" for region in REGIONS}
# Composite key that identifies a video within a poll.
_POLL_VIDEO_KEYS = ["poll_id", "video_id"]
_MAX_BLOCKS = 256


def enrich_channels(details: DataFrame, channels: DataFrame) -> DataFrame:
    """Left join the channel columns by poll and channel, defaulting the two counts to 0."""
    channel_attributes = channels.select(
        "poll_id", "channel_id", *schemas.CHANNEL_COLUMNS
    )
    enriched = join_dimension(
        details, channel_attributes, ["poll_id", "channel_id"], "left"
    )
    return enriched.fillna(0, subset=["subscriber_count", "channel_video_count"])


def enrich_comments(details: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join the comment columns, defaulting to 0.0. ``metrics`` must be unique per poll and video."""
    comment_metrics = metrics.select(*_POLL_VIDEO_KEYS, *schemas.COMMENT_COLUMNS)
    return details.join(comment_metrics, _POLL_VIDEO_KEYS, "left").fillna(
        0.0, subset=list(schemas.COMMENT_COLUMNS)
    )


def find_unfinished_polls(
    markers: DataFrame, responses_by_feed: ResponsesByFeed
) -> DataFrame:
    """Return the polls that have responses but no completion marker yet."""
    started_polls = union_all(
        responses.select("poll_id") for responses in responses_by_feed.values()
    ).distinct()
    return started_polls.join(markers, "poll_id", "left_anti").withColumn(
        "status", lit("unfinished")
    )


def preview_new_videos(tables: Tables) -> DataFrame:
    """Return the catalogue rows that ingesting a folder's finished polls would add, without touching the store."""
    responses_by_feed = read_feeds(tables)
    batch = PollBatch(tables.read("poll_markers"), responses_by_feed, tables.videos)
    return batch.catalogue_rows(tables.lexicon)


class _Discovery(NamedTuple):
    """The ``trending`` videos of all polls, including aborted ones, and a lookup of the ids already ``stored``."""

    trending: DataFrame
    stored: AbstractContextManager[DataFrame]


class PollBatch:
    """A batch of finished ``polls`` evaluated against ``known_videos``. A poll with a fatal reject is aborted.

    Three tables are staged because they are read more than once: the poll outcomes, the trending videos, and the
    existing and new videos. Other metrics needed for the log are collected during those writes. Charts are read
    concurrently with feed validation. ``persist_rejects`` is an optional hook that stores and returns the rejects.
    """

    def __init__(
        self,
        polls: DataFrame,
        responses_by_feed: ResponsesByFeed,
        known_videos: DataFrame,
        persist_rejects: Callable[[DataFrame], DataFrame] = lambda rejects: rejects,
    ):
        self._landed = responses_by_feed
        (self._outcomes, self._block_starts), (self._trending, stored_lookup) = (
            run_concurrently(
                polls.sparkSession,
                lambda: _stage_poll_outcomes(
                    polls, persist_rejects(extract_all_rejects(responses_by_feed))
                ),
                lambda: self._discover(polls, known_videos),
            )
        )
        self._applied = self._outcomes.filter(col("status") == "applied").select(
            "poll_id"
        )

        offset_exprs = {
            str(start): count_if(col("poll_id") < start) for start in self._block_starts
        }
        with stored_lookup as stored_ids:
            self._videos, block_offsets = stage_with_metrics(
                self._first_arrivals(stored_ids), **offset_exprs
            )
        self._added_before = [block_offsets[name] for name in offset_exprs]
        self._added = self._videos.filter(col("poll_id").isNotNull())

    def catalogue_rows(self, lexicon: DataFrame) -> DataFrame:
        """Return the catalogue rows for new videos, each with the ``poll_id`` that inserts it."""
        # Comments are shuffled only once: deduplication, scoring and the join are all keyed by poll and video.
        latest_comments = dedupe_last(
            repartition_if_small(self._landed[COMMENTS], *_POLL_VIDEO_KEYS),
            _POLL_VIDEO_KEYS,
            ["response_id"],
        )
        metrics = aggregate_page_metrics(
            latest_comments.join(self._added, _POLL_VIDEO_KEYS, "left_semi"), lexicon
        )
        with_channels = enrich_channels(
            self._added, build_channel_lookup(self._landed[CHANNELS])
        )
        return (
            enrich_comments(with_channels, metrics)
            .withColumn("added_at", format_ingest_timestamp("fetched_at"))
            .select(*schemas.VIDEOS.names, "poll_id")
        )

    def snapshots(self) -> DataFrame:
        """Return counter snapshots for each poll's tracked videos: those already stored or on its charts."""
        join_keys = self._sightings(COUNTERS)
        responses = filter_by_keys(
            deduplicate_successful_responses(self._landed[COUNTERS]), self._applied
        )
        counters = self._with_is_stored(
            flatten_statistics(extract_valid_items(responses, COUNTERS)), join_keys
        )
        trending = self._trending.select(
            *_POLL_VIDEO_KEYS, lit(True).alias("is_trending")
        )
        tracked = join_dimension(
            counters, trending, _POLL_VIDEO_KEYS, "left", join_keys
        ).filter("is_stored OR is_trending")
        return tracked.select("poll_id", *schemas.SNAPSHOTS.names)

    def ingest_counts(self, snapshots: DataFrame, n_known: int) -> DataFrame:
        """Build one log row per poll from the batch's ``snapshots`` and the catalogue size before the batch.

        Counts are null for aborted polls.
        """
        trending = self._with_is_stored(self._trending).withColumn(
            "new_count", ~col("is_stored")
        )
        count_sources = {
            "n_applied": self._applied,
            "trending_count": trending,
            "videos_saved": self._added.select("poll_id"),
            "snapshots_saved": snapshots.select("poll_id"),
        }
        poll_counts = (
            union_all(
                df.withColumn(name, lit(True)) for name, df in count_sources.items()
            )
            .groupBy("poll_id")
            .agg(
                *(
                    count_if(name).alias(name)
                    for name in (
                        *count_sources,
                        "new_count",
                        *_REGION_COUNT_COLUMNS.values(),
                    )
                )
            )
            .filter("n_applied > 0")
        )
        block_index = (
            size(
                F.filter(lit(self._block_starts), lambda start: start <= col("poll_id"))
            )
            - 1
        )
        added_before_in_block = F.sum("videos_saved").over(
            Window.partitionBy("block").orderBy("poll_id")
        ) - col("videos_saved")
        applied = (
            poll_counts.withColumn("block", block_index)
            .withColumn(
                "known_count",
                added_before_in_block + lit(self._added_before)[col("block")] + n_known,
            )
            .withColumns(
                {
                    "tracked_count": col("known_count") + col("new_count"),
                    "status": lit("applied"),
                }
            )
        )
        aborted = self._outcomes.filter(col("status") == "aborted")
        return union_all([applied, aborted]).select(*schemas.POLL_LOG.names)

    def _sightings(self, feed: Feed) -> DataFrame:
        """Select only a feed's poll and video ids, a cheap way to get its join key distribution."""
        return self._landed[feed].select(
            "poll_id", explode("items.id").alias("video_id")
        )

    def _discover(self, polls: DataFrame, known_videos: DataFrame) -> _Discovery:
        trending = stage(self._charted(polls))
        video_ids = union_all(
            df.select("video_id") for df in (trending, self._sightings(COUNTERS))
        )
        return _Discovery(
            trending, rows_with_keys(known_videos.select("video_id"), video_ids)
        )

    def _charted(self, polls: DataFrame) -> DataFrame:
        """Return one row per poll and trending video, with a flag for each region."""
        region_flags = (
            F.max(col("region") == region).alias(name)
            for region, name in _REGION_COUNT_COLUMNS.items()
        )
        # The aggregation also removes duplicate chart responses, which avoids a separate shuffle.
        trending = (
            extract_top_chart_entries(self._landed[CHARTS])
            .groupBy(*_POLL_VIDEO_KEYS)
            .agg(*region_flags)
        )
        return join_dimension(
            trending,
            polls.select("poll_id"),
            ["poll_id"],
            "left_semi",
            census=self._landed[CHARTS],
        )

    def _first_arrivals(self, stored_ids: DataFrame) -> DataFrame:
        """Return ``stored_ids`` with a null poll, plus each new video's earliest details from a poll it trended in."""
        details = flatten_videos(
            extract_valid_items(
                filter_by_keys(self._landed[VIDEOS], self._applied), VIDEOS
            )
        )
        details = join_dimension(
            details,
            self._trending.select(*_POLL_VIDEO_KEYS),
            _POLL_VIDEO_KEYS,
            "left_semi",
            self._sightings(VIDEOS),
        )
        return dedupe_first(
            union_all([stored_ids, details]),
            ["video_id"],
            ["poll_id", "response_id", "position"],
        )

    def _with_is_stored(
        self, df: DataFrame, join_keys: DataFrame | None = None
    ) -> DataFrame:
        """Add ``is_stored``: whether the row's video was in the catalogue when its poll began."""
        video_lookup = self._videos.selectExpr(
            "video_id", "poll_id AS added_by", "poll_id IS NULL AS was_known"
        )
        is_stored = coalesce(
            col("was_known") | (col("added_by") < col("poll_id")), lit(False)
        )
        joined = join_dimension(df, video_lookup, ["video_id"], "left", join_keys)
        return joined.select(*df.columns, is_stored.alias("is_stored"))


def _stage_poll_outcomes(
    polls: DataFrame, rejects: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Stage the poll outcomes and return them with the lower bounds of roughly equal-sized blocks of polls.

    The blocks partition the window that computes the log's running total.
    """
    n_blocks = min(get_shuffle_partitions(polls.sparkSession), _MAX_BLOCKS)
    block_starts = percentile_approx(
        "poll_id", [block / n_blocks for block in range(n_blocks)]
    )
    outcomes, metrics = stage_with_metrics(
        _outcomes(polls, rejects), starts=block_starts
    )
    return outcomes, sorted(set(metrics["starts"] or [0]))


def _outcomes(polls: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the ``status`` of each distinct poll: 'aborted' if it has a fatal reject, otherwise 'applied'."""
    poll_flags = union_all(
        [
            polls.select("poll_id", lit(True).alias("is_finished")),
            rejects.select("poll_id", "fatal"),
        ]
    )
    status = when(F.max("fatal"), "aborted").otherwise("applied")
    outcomes = poll_flags.groupBy("poll_id").agg(
        F.max("is_finished").alias("is_finished"), status.alias("status")
    )
    return outcomes.filter("is_finished").drop("is_finished")
