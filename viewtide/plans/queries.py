"""Trial runs of the batch jobs: each reads a directory of input tables, writes to scratch space and
returns the job's output."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object, lit, zeroifnull

from viewtide import schemas
from viewtide.feeds.flatten import build_channel_lookup, extract_video_details
from viewtide.feeds.responses import extract_all_rejects, read_feeds
from viewtide.functions.times import parse_utc
from viewtide.operators.ordered import with_quantile_blocks
from viewtide.plans import (
    archive,
    backfill,
    channels,
    compaction,
    exports,
    ingest,
    inventory,
    landing,
    refresh,
    relabel,
    repair,
)
from viewtide.sources.outputs import write_table
from viewtide.sources.scratch import new_scratch_path, stage
from viewtide.sources.store import (
    CATALOGUE,
    HISTORY,
    POLLED,
    STORED,
    CatalogueKeyError,
    LoadTransaction,
    Store,
)
from viewtide.sources.tables import Tables

log = logging.getLogger(__name__)


def create_scratch_store(tables: Tables) -> Store:
    """Create a store in scratch space, seeded with the given catalogue and history."""
    return Store(tables.spark, new_scratch_path(tables.spark, "store")).create_tables(
        starting_from=tables
    )


def _ingest(store: Store, tables: Tables) -> Store:
    ingest.ingest_polls(
        store, tables.read("poll_markers"), read_feeds(tables), tables.lexicon
    )
    return store


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty store, load both tables, rerun table creation, and profile the columns."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "store")).create_tables()
    txn = LoadTransaction(store, STORED)
    txn.append_videos(tables.videos)
    txn.append_statistics(tables.snapshots)
    txn.publish()
    return inventory.profile_columns(store.create_tables())


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw landing lines into response tables, and report each line's status and items."""
    output = Tables(spark, new_scratch_path(spark, "responses"))
    return landing.parse_landing(Tables(spark, data_dir).read("landing_lines"), output)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the failed responses and invalid items of all feeds; ``fatal`` ones abort a poll."""
    rejects = extract_all_rejects(read_feeds(Tables(spark, data_dir)))
    return write_table(rejects, new_scratch_path(spark, "quarantine")).drop("evidence")


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all completed polls, and return the videos added to the catalogue."""
    tables = Tables(spark, data_dir)
    return _ingest(create_scratch_store(tables), tables).scan_table(
        CATALOGUE, POLLED, with_poll_id=True
    )


def ingest_poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all completed polls, and return the snapshots added to the history."""
    tables = Tables(spark, data_dir)
    new_snapshots = _ingest(create_scratch_store(tables), tables).scan_table(
        HISTORY, POLLED, with_poll_id=True
    )
    return new_snapshots.select("poll_id", *schemas.SNAPSHOTS.names)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort an ingest after it writes its videos, retry it to completion,
    rerun it to check idempotency, and return the row counts for each video."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    ingest.write_new_videos(
        LoadTransaction(store, POLLED),
        tables.read("poll_markers"),
        read_feeds(tables),
        tables.lexicon,
    )
    _ingest(store, tables)
    return inventory.profile_videos(_ingest(store, tables))


def ingest_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines in three batches, replay them all, and summarise the rows added for each video."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    responses = Tables(spark, new_scratch_path(spark, "responses"))
    lines = tables.read("landing_lines")
    poll_id = zeroifnull(get_json_object("raw_line", "$.poll_id").try_cast("long"))
    batched_lines = stage(
        with_quantile_blocks(lines.withColumn("poll", poll_id), "poll", "delivery", 3)
    )
    batches = [
        batched_lines.filter(col("delivery") == batch_id).select(*lines.columns)
        for batch_id in range(3)
    ]
    for batch in [*batches, lines]:
        landing.ingest_landing(store, batch, responses, tables.lexicon)
    return inventory.summarize_polled_videos(store)


def import_legacy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the strict import on a populated store, and return the conflicting ids."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    master = tables.read("legacy_master")
    conflicts = backfill.find_import_conflicts(store, master)
    try:
        backfill.import_legacy(store, master, tables.read("legacy_daily"))
    except CatalogueKeyError as error:
        log.warning("the import was refused: %s", error)
    count_columns = {"videos_after": CATALOGUE, "snapshots_after": HISTORY}
    return conflicts.withColumns(
        {
            name: store.scan_table(table).agg(count("*")).scalar()
            for name, table in count_columns.items()
        }
    )


def merge_legacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy exports into a populated store, and report the rows added for each exported video."""
    tables = Tables(spark, data_dir)
    return backfill.merge_legacy(
        create_scratch_store(tables),
        tables.read("legacy_master"),
        tables.read("legacy_daily"),
    )


def repair_backfilled_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalogue with backfill defaults replaced by feed values, and return the backfilled videos."""
    tables = Tables(spark, data_dir)
    details = extract_video_details(tables.read("video_responses"))
    channel_lookup = build_channel_lookup(tables.read("channel_responses"))
    return repair.repair_backfilled(
        tables.videos,
        details,
        channel_lookup,
        new_scratch_path(spark, "repaired-catalogue"),
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled feature table, one row per snapshot."""
    tables = Tables(spark, data_dir)
    store = Store(spark, data_dir)
    path = new_scratch_path(spark, "features")
    if store.manifest().version:
        return exports.write_store_features(store, path)
    return exports.write_features(tables.videos, tables.snapshots, path)


def build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus of cleaned titles and tags, one record per video."""
    tables = Tables(spark, data_dir)
    return exports.write_corpus(
        tables.videos, tables.snapshots, new_scratch_path(spark, "corpus")
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh, and return each exported video's origin, labels and corpus record."""
    pipeline = refresh.RefreshPipeline(
        spark, data_dir, new_scratch_path(spark, "refresh")
    )
    results = pipeline.run()
    return refresh.summarize_exported_videos(
        pipeline.store, results["features"], results["corpus"]
    )


def upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a channel table from the catalogue and upsert every polled channel into it."""
    tables = Tables(spark, data_dir)
    table = channels.open_channel_table(spark, new_scratch_path(spark, "channels"))
    return channels.upsert_channels(
        table, tables.videos, build_channel_lookup(tables.read("channel_responses"))
    )


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each channel's subscriber count, country and keywords."""
    channel_lookup = build_channel_lookup(
        Tables(spark, data_dir).read("channel_responses")
    )
    return channels.write_channel_history(
        channel_lookup, new_scratch_path(spark, "channel-history")
    )


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, rewrite it partitioned by day, and summarise each day."""
    return compaction.compact_snapshots(
        Tables(spark, data_dir).snapshots, new_scratch_path(spark, "compacted")
    )


def archive_lost_videos(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Archive the videos last seen before ``cutoff``, rerun to check idempotency, and return each id's location."""
    store = create_scratch_store(Tables(spark, data_dir))
    for _ in range(2):
        archive.archive_lost_videos(store, cutoff)
    return archive.get_video_locations(store)


def refresh_labels_incremental(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 4, 22, tzinfo=UTC),
) -> DataFrame:
    """Store the peaks as of ``since``, merge in the later snapshots, and report the label changes."""
    tables = Tables(spark, data_dir)
    peaks = relabel.open_peak_table(spark, new_scratch_path(spark, "peaks"))
    is_new = parse_utc("fetch_timestamp") >= lit(since)
    relabel.merge_increment(peaks, tables.snapshots.filter(~is_new), increment=0)
    relabel.merge_increment(peaks, tables.snapshots.filter(is_new), increment=1)
    return relabel.compute_label_changes(peaks, tables.videos, increment=1)
