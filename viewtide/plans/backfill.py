"""Backfill from the two legacy CSV exports: a master list of videos and their daily counts.

The jobs take the exports as DataFrames of raw values with a ``line_no``, as returned by ``read_exports``.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    unix_micros,
    when,
)

from viewtide import schemas
from viewtide.features.snapshots import timed_snapshots
from viewtide.functions.numbers import whole_number
from viewtide.functions.times import MICROS_PER_DAY, format_ingest_timestamp, parse_utc
from viewtide.operators.rows import dedupe_first, union_all, with_column_evaluated_once
from viewtide.sources.csv_records import read_csv_records
from viewtide.sources.overlap import run_concurrently
from viewtide.sources.scratch import stage, stage_with_metrics
from viewtide.sources.store import (
    CATALOGUE,
    HISTORY,
    LEGACY,
    LEGACY_REJECTS,
    LoadTransaction,
    Store,
)
from viewtide.sources.tables import conform_to_schema
from viewtide.sources.text_files import read_legacy_csv

log = logging.getLogger(__name__)

# Strings that spreadsheet and dataframe tools write to CSV for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Defaults for the catalogue columns missing from the master export, in catalogue order.
LEGACY_DEFAULTS = {
    "description": "",
    "channel_published_at": None,
    "channel_country": None,
    "channel_video_count": 0,
    "channel_keywords": "",
    "channel_topic_categories": "",
    "avg_comment_sentiment": 0.0,
    "comment_sentiment_std": 0.0,
    "avg_top_comment_replies": 0.0,
    "thumbnail_url": "",
    "topic_categories": "",
    "license": "youtube",
    "live_broadcast_content": "none",
    "default_language": None,
    "default_audio_language": None,
    "is_embeddable": True,
    "made_for_kids": False,
    "favorite_count": 0,
    "definition": "hd",
    "caption": "false",
    "licensed_content": False,
}


class ImportCounts(NamedTuple):
    """The number of rows that an import added to each table."""

    videos: int
    snapshots: int


def read_exports(
    spark: SparkSession, master_path: str, daily_path: str, multiline_daily: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read the master and daily exports concurrently. If ``multiline_daily`` is false, each daily line is one record."""
    return run_concurrently(
        spark,
        lambda: read_legacy_csv(spark, master_path, schemas.LEGACY_MASTER),
        lambda: read_legacy_csv(
            spark, daily_path, schemas.LEGACY_DAILY, multiline_daily
        ),
    )


def import_legacy(
    store: Store, master: DataFrame, daily: DataFrame, added_at: datetime | None = None
) -> ImportCounts:
    """Load both exports in full. Raise ``CatalogueKeyError`` if any master id is already stored.

    This check runs before anything is written to the store. The tables are then written concurrently.
    """
    txn, master = LoadTransaction(store, LEGACY), normalize_nulls(master)
    txn.require_unstored(master)

    def append_master() -> None:
        staged_master, metrics = stage_with_metrics(master, n=count("video_id"))
        run_concurrently(
            store.spark,
            lambda: txn.append_new_videos(
                build_legacy_videos(staged_master, added_at), metrics["n"]
            ),
            lambda: txn.append(
                LEGACY_REJECTS,
                _build_rejects(staged_master, "master", _missing_id_reason()),
            ),
        )

    def append_daily() -> None:
        txn.append_statistics(conform_legacy_statistics(normalize_nulls(daily)))

    run_concurrently(store.spark, append_master, append_daily)
    txn.publish()
    counts = ImportCounts(txn.appended[CATALOGUE], txn.appended[HISTORY])
    log.info("imported %d videos and %d snapshots", *counts)
    return counts


def find_import_conflicts(store: Store, master: DataFrame) -> DataFrame:
    """Return the ids that would make ``import_legacy`` fail, with their exported and stored titles."""
    exported = (
        normalize_nulls(master)
        .groupBy("video_id")
        .agg(
            count("*").alias("export_rows"),
            F.min("line_no").alias("first_line_no"),
            min_by("title", "line_no").alias("export_title"),
        )
    )
    stored = store.scan_table(CATALOGUE).select(
        "video_id", col("title").alias("stored_title")
    )
    return exported.join(stored, "video_id")


def merge_legacy(
    store: Store, master: DataFrame, daily: DataFrame, added_at: datetime | None = None
) -> DataFrame:
    """Insert only the videos and snapshots missing from the store, and return a report with one row per exported id."""
    txn = LoadTransaction(store, LEGACY)
    existing_ids = txn.video_ids
    master, daily = normalize_nulls(master), normalize_nulls(daily)

    def append_videos() -> None:
        # Stage these rows because key validation, range partitioning and the write each read them.
        txn.append_videos(
            stage(
                build_legacy_videos(master, added_at).join(
                    existing_ids, "video_id", "left_anti"
                )
            )
        )

    def append_rejects_and_snapshots() -> DataFrame:
        daily_reason = _missing_id_reason().when(
            parse_utc("fetch_date").isNull(), "bad_fetch_date"
        )
        rejects = _build_rejects(master, "master", _missing_id_reason()).unionByName(
            _build_rejects(daily, "daily", daily_reason)
        )
        txn.append(
            LEGACY_REJECTS,
            rejects.join(
                store.scan_table(LEGACY_REJECTS), rejects.columns, "left_anti"
            ),
        )
        return txn.append_statistics(
            _find_missing_snapshots(daily, store.scan_table(HISTORY))
        )

    _, inserted = run_concurrently(
        store.spark, append_videos, append_rejects_and_snapshots
    )
    txn.publish()
    return _build_merge_report(master, daily, inserted, existing_ids)


def inspect_export_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return every record of the named CSV exports as the backfill parses it, for review before importing.

    The columns are ``export_name``, ``record_no``, ``repeats_header`` (which flags header rows left by concatenating
    exports), followed by the union of all header columns. Missing values are null.
    """

    def read_export(name: str, path: str) -> DataFrame:
        records = read_csv_records(spark, path)
        columns = list(dict.fromkeys(records.header))
        is_header = (
            array(*map(records.cell, columns))
            .eqNullSafe(lit(columns))
            .alias("repeats_header")
        )
        data_cols = (
            _null_if_missing(records.cell(column)).alias(column) for column in columns
        )
        metadata_cols = lit(name).alias("export_name"), col("line_no").alias(
            "record_no"
        )
        return records.rows.select(*metadata_cols, is_header, *data_cols)

    return union_all(read_export(name, path) for name, path in paths.items())


def normalize_nulls(export: DataFrame) -> DataFrame:
    """Replace all ``NULL_MARKERS`` values with null."""
    data_cols = [name for name in export.columns if name != "line_no"]
    return export.withColumns({name: _normalized_col(name) for name in data_cols})


@cache
def _normalized_col(name: str) -> Column:
    return _null_if_missing(col(name))


def build_legacy_videos(
    master: DataFrame, added_at: datetime | None = None
) -> DataFrame:
    """Build a catalogue row from each video's first record. ``added_at`` defaults to the current time."""
    deduped = dedupe_first(
        master.filter(col("video_id").isNotNull()), ["video_id"], ["line_no"]
    )
    videos = rename_legacy_master(deduped).withColumn(
        "subscriber_count", whole_number("subscriber_count")
    )
    return conform_to_schema(
        apply_legacy_defaults(videos, added_at or datetime.now(UTC)), schemas.VIDEOS
    )


def rename_legacy_master(master: DataFrame) -> DataFrame:
    """Rename the master export's columns to match the catalogue schema."""
    return master.withColumnsRenamed(
        {"video_published_at": "published_at", "duration_seconds": "duration"}
    )


def apply_legacy_defaults(videos: DataFrame, added_at: datetime) -> DataFrame:
    """Set ``LEGACY_DEFAULTS`` and ``added_at``, overwriting any export column of the same name."""
    return videos.withColumns(
        _typed_defaults() | {"added_at": format_ingest_timestamp(lit(added_at))}
    )


@cache
def _typed_defaults() -> dict[str, Column]:
    return {
        name: lit(value).cast(schemas.VIDEOS[name].dataType)
        for name, value in LEGACY_DEFAULTS.items()
    }


def conform_legacy_statistics(daily: DataFrame) -> DataFrame:
    """Conform the daily export to the history schema, keeping any ``line_no``. Unparseable counts become null, never 0."""
    counts = (whole_number(name).alias(name) for name in schemas.COUNT_COLUMNS)
    order_cols = [name for name in daily.columns if name == "line_no"]
    return daily.select(
        *order_cols, "video_id", col("fetch_date").alias("fetch_timestamp"), *counts
    )


def _find_missing_snapshots(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first exported snapshot for each video and timestamp not already in the history."""
    snapshot_key = ["video_id", "fetched_at"]
    parsed = with_column_evaluated_once(
        conform_legacy_statistics(daily), "fetched_at", parse_utc("fetch_timestamp")
    )
    exported = stage(
        dedupe_first(parsed.dropna(subset=snapshot_key), snapshot_key, ["line_no"])
    )
    # Only history rows within the export's time range need to be shuffled.
    micros = unix_micros("fetched_at")
    start_micros, end_micros = exported.agg(F.min(micros), F.max(micros)).first()
    if start_micros is None:
        return exported
    prefiltered = history.filter(
        _date_range_prefilter("fetch_timestamp", start_micros, end_micros)
    )
    existing_keys = (
        timed_snapshots(prefiltered)
        .filter(micros.between(start_micros, end_micros))
        .select(*snapshot_key)
        .distinct()
    )
    return exported.join(existing_keys, snapshot_key, "left_anti")


def _date_range_prefilter(
    timestamp_col: str, start_micros: int, end_micros: int
) -> Column:
    """Build a coarse pushdown filter that keeps all timestamp strings in the given range without parsing them.

    A valid timestamp string starts with its local date, which is at most one day from the UTC date.
    """

    def to_iso_date(epoch_day: int) -> str:
        return date.fromordinal(
            min(max(date(1970, 1, 1).toordinal() + epoch_day, 1), date.max.toordinal())
        ).isoformat()

    return col(timestamp_col).between(
        to_iso_date(start_micros // MICROS_PER_DAY - 1),
        f"{to_iso_date(end_micros // MICROS_PER_DAY + 1)}~",
    )


def _build_merge_report(
    master: DataFrame, daily: DataFrame, inserted: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    sources = {
        "master_lines": master,
        "daily_lines": daily,
        "snapshots_inserted": inserted,
    }
    counts = (
        union_all(
            df.select("video_id", lit(True).alias(name)) for name, df in sources.items()
        )
        .filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(*(count(name).alias(name) for name in sources))
    )
    action = (
        when(col("was_known"), "kept")
        .when(col("master_lines") > 0, "inserted")
        .otherwise("absent")
    )
    return counts.join(
        existing_ids.withColumn("was_known", lit(True)), "video_id", "left"
    ).select(
        "video_id",
        action.alias("video_action"),
        "snapshots_inserted",
        (col("daily_lines") - col("snapshots_inserted")).alias("snapshots_skipped"),
    )


def _null_if_missing(value: Column) -> Column:
    # A SQL string passes the whole list in a single JVM call instead of one call per marker.
    return when(~array_contains(expr(f"array{NULL_MARKERS}"), value), value)


def _missing_id_reason() -> Column:
    return when(col("video_id").isNull(), "no_video_id")


def _build_rejects(export: DataFrame, name: str, reason: Column) -> DataFrame:
    record = struct(*(column for column in export.columns if column != "line_no"))
    checked = export.select(
        lit(name).alias("export"),
        "line_no",
        reason.alias("reason"),
        to_json(record).alias("evidence"),
    )
    return checked.filter(col("reason").isNotNull())
