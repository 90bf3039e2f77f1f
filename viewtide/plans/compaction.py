"""Compact the append-only history into a typed, deduplicated table partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from viewtide.features.snapshots import timed_snapshots
from viewtide.functions.times import parse_utc, utc_day
from viewtide.schemas import COUNT_COLUMNS
from viewtide.sources.outputs import replace_partitions, replace_table


def compact_snapshots(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<output_dir>/by_day`` and ``<output_dir>/quarantine``, and return a per-day summary.

    ``copies`` counts the input rows merged into each output row. A rerun overwrites the day partitions it covers.
    """
    deduped = (
        timed_snapshots(snapshots)
        .groupBy("video_id", "fetched_at", *COUNT_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("fetch_day", utc_day("fetched_at"))
    )
    table = replace_partitions(deduped, f"{output_dir}/by_day", by="fetch_day")

    reason = when(col("video_id").isNull(), "no_video_id").when(
        parse_utc("fetch_timestamp").isNull(), "bad_fetch_timestamp"
    )
    replace_table(
        snapshots.withColumn("reason", reason).dropna(subset="reason"),
        f"{output_dir}/quarantine",
    )

    return table.groupBy("fetch_day").agg(
        F.sum("copies").alias("rows_in"),
        count("*").alias("rows_kept"),
        count_distinct("video_id").alias("video_count"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
