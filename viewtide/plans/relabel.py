"""Update video labels incrementally from new snapshots, without rescanning the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from viewtide.features.labels import (
    PEAK_COLUMNS,
    attach_days_to_peak,
    peak_aggregates,
    aggregate_snapshot_peaks,
    with_labels,
)
from viewtide.features.snapshots import timed_snapshots
from viewtide.schemas import INSTANT, LONG, TEXT, make_struct
from viewtide.sources.batch_tables import KeyedTable
from viewtide.sources.scratch import stage

_PEAK_SCHEMA = make_struct(
    video_id=TEXT, snapshot_count=LONG, peak_view_count=LONG, peak_at=INSTANT
)


def open_peak_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of snapshot counts and peaks per video id, the only history aggregates that labelling needs.

    It includes ids missing from the catalogue, since snapshots may arrive before their video.
    """
    return KeyedTable(spark, path, _PEAK_SCHEMA, ["video_id"])


def merge_increment(table: KeyedTable, snapshots: DataFrame, increment: int) -> None:
    """Merge new snapshots into the peak table. Increments are numbered in order; the latest may be replayed."""
    if increment < table.next_batch_id() - 1:
        raise ValueError(
            f"increment {increment} comes before one that is already merged"
        )
    new_peaks = aggregate_snapshot_peaks(timed_snapshots(snapshots)).withColumn(
        "is_fresh", lit(True)
    )
    merged = (
        new_peaks.unionByName(table.read(before=increment), allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.sum("snapshot_count").alias("snapshot_count"),
            *peak_aggregates("peak_view_count", "peak_at"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        .filter("is_fresh")
    )
    table.upsert(merged, increment)


def compute_label_changes(
    table: KeyedTable, videos: DataFrame, increment: int
) -> DataFrame:
    """Return each video's current labels, its labels before ``increment``, and the change type.

    Label thresholds are global, so a video without new snapshots can also be relabelled.
    """

    def compute_labels(peaks: DataFrame) -> DataFrame:
        return with_labels(
            stage(attach_days_to_peak(peaks, videos).select(*PEAK_COLUMNS))
        )

    previous = compute_labels(table.read(before=increment)).select(
        "video_id",
        col("peak_view_count").alias("old_peak"),
        col("will_trend").alias("old_will_trend"),
        col("performance_bucket").alias("old_bucket"),
    )

    def differs(new_column: str, old_column: str) -> Column:
        return ~col(new_column).eqNullSafe(col(old_column))

    change_kind = (
        when(col("old_will_trend").isNull(), "new")
        .when(
            differs("will_trend", "old_will_trend")
            | differs("performance_bucket", "old_bucket"),
            "relabelled",
        )
        .when(differs("peak_view_count", "old_peak"), "peak_raised")
        .otherwise("same")
    )
    return (
        compute_labels(table.read())
        .join(previous, "video_id", "left")
        .withColumn("change_kind", change_kind)
        .drop("old_peak")
    )
