"""Poll ingestion: insert each newly charting video once, and snapshot every tracked video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewtide import schemas
from viewtide.feeds.polls import PollBatch
from viewtide.feeds.responses import ResponsesByFeed, filter_by_keys
from viewtide.sources.observed import compute_metrics
from viewtide.sources.overlap import run_concurrently
from viewtide.sources.store import (
    CATALOGUE,
    FEED_REJECTS,
    POLL_LOG,
    POLLED,
    LoadTransaction,
    Store,
)
from viewtide.sources.tables import empty_table


def ingest_polls(
    store: Store, markers: DataFrame, responses: ResponsesByFeed, lexicon: DataFrame
) -> DataFrame:
    """Ingest the polls in ``markers`` that are not yet in the poll log, and return their log rows.

    All polls are committed in one transaction, so a failed job leaves the store unchanged and is safe to retry.
    The catalogue is written concurrently with the history and the log, since neither branch reads the other.
    """
    txn = LoadTransaction(store, POLLED)
    pending = markers.select("poll_id")
    bounds = _get_poll_id_bounds(pending)
    if bounds and (
        logs := [
            part
            for part in txn.parts
            if part.table == POLL_LOG and part.may_hold_polls(*bounds)
        ]
    ):
        pending = pending.distinct().join(
            store.scan_parts(POLL_LOG, logs), "poll_id", "left_anti"
        )
        bounds = _get_poll_id_bounds(pending)
    if not bounds:
        return empty_table(store.spark, schemas.POLL_LOG)
    # The range filter is pushed down to the Parquet scans, which skip the row groups of older polls.
    responses = {
        feed: df.filter(col("poll_id").between(*bounds))
        for feed, df in responses.items()
    }

    n_known = txn.row_count(CATALOGUE)
    batch = _build_validated_batch(txn, pending, responses)
    _, poll_log = run_concurrently(
        store.spark,
        lambda: _append_videos(txn, batch, lexicon),
        lambda: txn.append(
            POLL_LOG,
            batch.ingest_counts(txn.append_statistics(batch.snapshots()), n_known),
        ),
    )
    txn.publish()
    return poll_log


def write_new_videos(
    txn: LoadTransaction,
    polls: DataFrame,
    responses: ResponsesByFeed,
    lexicon: DataFrame,
) -> DataFrame:
    """Run the first half of an ingest: validate the polls, quarantine their rejects and append their videos."""
    return _append_videos(txn, _build_validated_batch(txn, polls, responses), lexicon)


def _build_validated_batch(
    txn: LoadTransaction, polls: DataFrame, responses: ResponsesByFeed
) -> PollBatch:
    def quarantine_rejects(rejects: DataFrame) -> DataFrame:
        return txn.append(
            FEED_REJECTS, filter_by_keys(rejects, polls.select("poll_id"))
        )

    return PollBatch(polls, responses, txn.video_ids, quarantine_rejects)


def _append_videos(
    txn: LoadTransaction, batch: PollBatch, lexicon: DataFrame
) -> DataFrame:
    # The batch has one row per id that its catalogue lookup did not find, so key uniqueness needs no second check.
    return txn.append(CATALOGUE, batch.catalogue_rows(lexicon))


def _get_poll_id_bounds(polls: DataFrame) -> tuple[int, int] | None:
    bounds = compute_metrics(polls, first=F.min("poll_id"), last=F.max("poll_id"))
    return None if bounds["first"] is None else (bounds["first"], bounds["last"])
