"""Channel tables: current attributes and their change history, neither of which the insert-only catalogue tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from viewtide import schemas
from viewtide.functions.times import parse_utc
from viewtide.operators.ordered import (
    RunningAggregate,
    with_quantile_blocks,
    with_preceding_aggregates,
)
from viewtide.operators.rows import dedupe_last, union_all
from viewtide.sources.batch_tables import KeyedTable
from viewtide.sources.outputs import write_table
from viewtide.sources.scratch import stage

VERSIONED_COLUMNS = ("subscriber_count", "channel_country", "channel_keywords")

_CHANNEL_SCHEMA = schemas.make_struct(
    channel_id=schemas.TEXT,
    **{name: schemas.VIDEOS[name].dataType for name in schemas.CHANNEL_COLUMNS},
    last_poll_id=schemas.LONG,
    action=schemas.TEXT,
)


def open_channel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of current channel attributes that ``upsert_channels`` maintains at ``path``."""
    return KeyedTable(spark, path, _CHANNEL_SCHEMA, ["channel_id"])


def upsert_channels(
    table: KeyedTable, videos: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Upsert polled channels into the table, seeding it from the catalogue on the first run.

    A channel is only overwritten by a later poll, so stale or replayed ``lookups`` have no effect.
    ``action`` records whether a row came from the catalogue ('kept'), from a poll that overwrote a
    catalogue row ('updated'), or from polls alone ('inserted').
    """
    if table.next_batch_id() == 0:
        table.upsert(_extract_catalogue_channels(videos), 0)
    stored = table.read().select("channel_id", "last_poll_id", "action")
    action = when(col("action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    updates = (
        dedupe_last(lookups, ["channel_id"], ["poll_id"])
        .join(stored, "channel_id", "left")
        .filter(col("last_poll_id").isNull() | (col("poll_id") > col("last_poll_id")))
        .withColumns({"last_poll_id": col("poll_id"), "action": action})
    )
    table.upsert(updates, table.next_batch_id())
    return table.read()


def _extract_catalogue_channels(videos: DataFrame) -> DataFrame:
    channel_records = videos.filter(col("channel_id").isNotNull()).select(
        "channel_id",
        *schemas.CHANNEL_COLUMNS,
        parse_utc("added_at").alias("added_at"),
        "video_id",
    )
    latest_records = dedupe_last(
        channel_records, ["channel_id"], ["added_at", "video_id"]
    )
    return latest_records.withColumns(
        {"last_poll_id": lit(None).cast("long"), "action": lit("kept")}
    )


def write_channel_history(lookups: DataFrame, path: str) -> DataFrame:
    """Write the output of ``build_channel_versions`` to a new table and return a DataFrame that reads from it."""
    return write_table(build_channel_versions(lookups), path)


def build_channel_versions(lookups: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per channel and run of consecutive polls with unchanged ``VERSIONED_COLUMNS``."""
    # Each boundary ends the version that started at the previous boundary.
    version_start = struct("polls_before", "fetched_at", "facts", "subscriber_change")
    boundaries = with_preceding_aggregates(
        _find_version_boundaries(lookups),
        by=["channel_id"],
        order=["polls_before"],
        block="block",
        aggregates={
            "opening": RunningAggregate(F.max, version_start),
            "version": RunningAggregate(F.sum, lit(1)),
        },
    )
    return boundaries.filter(col("version").isNotNull()).select(
        "channel_id",
        col("version").cast("int"),
        "opening.facts.*",
        col("opening.fetched_at").alias("valid_from"),
        col("fetched_at").alias("valid_to"),
        (col("polls_before") - col("opening.polls_before")).alias("poll_count"),
        "opening.subscriber_change",
    )


def _find_version_boundaries(lookups: DataFrame) -> DataFrame:
    """Return the observations that start a version, plus a sentinel row after each channel's last observation."""
    observations = lookups.select(
        "channel_id", "poll_id", "fetched_at", struct(*VERSIONED_COLUMNS).alias("facts")
    )
    observations = with_quantile_blocks(stage(observations), "poll_id", "block")
    sentinels = observations.groupBy("channel_id").agg(
        F.max("poll_id").alias("poll_id"), F.max("block").alias("block")
    )
    with_previous = with_preceding_aggregates(
        union_all([observations, sentinels]),
        by=["channel_id"],
        order=["poll_id", col("facts").isNull()],
        block="block",
        aggregates={
            "previous": RunningAggregate(F.max, struct("poll_id", "facts")),
            "polls_before": RunningAggregate(F.sum, lit(1)),
        },
    )
    return stage(
        with_previous.filter(~col("facts").eqNullSafe(col("previous.facts"))).select(
            "channel_id",
            "block",
            zeroifnull("polls_before").alias("polls_before"),
            "fetched_at",
            "facts",
            (
                col("facts.subscriber_count") - col("previous.facts.subscriber_count")
            ).alias("subscriber_change"),
        )
    )
