"""Replace backfill defaults with feed values, since the insert-only ingest never updates an existing video."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from viewtide import schemas
from viewtide.operators.rows import dedupe_first
from viewtide.operators.skew import join_dimension
from viewtide.plans.backfill import LEGACY_DEFAULTS
from viewtide.sources.outputs import replace_table
from viewtide.sources.scratch import stage

CHANNEL_REPAIR_COLUMNS = [
    name for name in LEGACY_DEFAULTS if name in schemas.CHANNEL_COLUMNS
]
DETAIL_REPAIR_COLUMNS = [
    name
    for name in LEGACY_DEFAULTS
    if name not in (*CHANNEL_REPAIR_COLUMNS, *schemas.COMMENT_COLUMNS)
]


def repair_backfilled(
    videos: DataFrame, details: DataFrame, channels: DataFrame, path: str
) -> DataFrame:
    """Write a full copy of the catalogue, enriching backfilled videos with their earliest details and channel data.

    Backfilled videos are identified by the backfill's empty ``thumbnail_url``. Returns those videos from the written
    table, with flags for whether details and a channel matched. Overwrites any existing copy at ``path``.
    """
    first_details = dedupe_first(
        details, ["video_id"], ["poll_id", "response_id", "position"]
    )
    first_channels = dedupe_first(channels, ["channel_id"], ["poll_id"])
    is_backfilled = col("thumbnail_url").eqNullSafe(LEGACY_DEFAULTS["thumbnail_url"])
    backfilled = videos.filter(is_backfilled)

    channel_lookup = first_channels.select(
        "channel_id", struct(*CHANNEL_REPAIR_COLUMNS).alias("channel")
    )
    video_lookup = first_details.select(
        "video_id", struct(*DETAIL_REPAIR_COLUMNS).alias("details")
    )
    joined = join_dimension(backfilled, channel_lookup, ["channel_id"], "left").join(
        video_lookup, "video_id", "left"
    )
    updates = _build_replacement_columns(
        "details", DETAIL_REPAIR_COLUMNS
    ) | _build_replacement_columns("channel", CHANNEL_REPAIR_COLUMNS)
    repaired = stage(joined.withColumns(updates).drop("details", "channel"))

    written = replace_table(
        videos.filter(~is_backfilled).unionByName(repaired.select(*videos.columns)),
        path,
    )
    match_flags = repaired.select("video_id", "details_found", "channel_found")
    return match_flags.join(
        written.select("video_id", *DETAIL_REPAIR_COLUMNS, *CHANNEL_REPAIR_COLUMNS),
        "video_id",
    )


def _build_replacement_columns(
    source: str, columns: Sequence[str]
) -> dict[str, Column]:
    """Build update expressions and a match flag. A matched ``source`` overwrites all ``columns``, even with nulls."""
    is_matched = col(source).isNotNull()
    updates = {
        name: when(is_matched, col(source)[name]).otherwise(col(name))
        for name in columns
    }
    return updates | {f"{source}_found": is_matched}
