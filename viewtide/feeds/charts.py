"""Extraction of ranked entries from chart responses."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from viewtide.feeds.responses import (
    CHARTS,
    deduplicate_successful_responses,
    explode_items,
    first_page_items,
    page_is_sound,
)

# Regions whose charts are polled.
REGIONS = ("IN", "US", "GB", "JP", "BR")


def chart_entries(responses: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming responses and extract their top chart entries."""
    return extract_top_chart_entries(
        deduplicate_successful_responses(responses.filter(col("region").isin(*REGIONS)))
    )


def extract_top_chart_entries(
    responses: DataFrame, regions: Sequence[str] = REGIONS, k: int = CHARTS.page_size
) -> DataFrame:
    """Return the top ``k`` entries of each successful chart in the given regions, with their ``chart_rank``.

    A chart with an invalid item in its top ``k`` is skipped entirely, since its ranks are unreliable.
    """
    feed = replace(CHARTS, page_size=k)
    charts = responses.filter(col("region").isin(*regions) & page_is_sound(feed))
    return explode_items(charts, first_page_items(feed)).select(
        "response_id",
        col("position").alias("chart_rank"),
        "poll_id",
        "region",
        "fetched_at",
        col("item.id").alias("video_id"),
    )


def chart_points() -> Column:
    """Return an entry's rank-based weight, from 50 points for rank 1 down to 1 point for rank 50."""
    return CHARTS.page_size + 1 - col("chart_rank")


def region_bit() -> Column:
    """Encode an entry's region as a bit flag, so ``F.bit_or`` can aggregate regions into a bitmask."""
    return sum(
        when(col("region") == region, 1 << bit).otherwise(0)
        for bit, region in enumerate(REGIONS)
    )
