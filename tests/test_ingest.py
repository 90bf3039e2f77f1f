"""Tests for poll ingestion, using five synthetic polls with hand-computed expected results."""

import pytest

from tests.executions import recorded
from tests.rows import (
    chart,
    make_comments_response,
    counters,
    make_details_response,
    marker,
    make_response,
    values,
    video,
)
from viewtide import schemas
from viewtide.feeds.flatten import flatten_videos
from viewtide.feeds.responses import VIDEOS, read_feeds, extract_valid_items
from viewtide.plans import queries
from viewtide.plans.consolidation import consolidate_store
from viewtide.plans.ingest import ingest_polls
from viewtide.sources.store import (
    CATALOGUE,
    FEED_REJECTS,
    HISTORY,
    POLL_LOG,
    POLLED,
    LoadTransaction,
    Store,
)

ALL_VIDEO_VIEWS = {"a": "1", "b": None, "c": "3", "d": "4", "e": "5"}

EXPECTED_ADDED_VIDEOS = [("c", 1, "first"), ("d", 3, "third")]
EXPECTED_SNAPSHOTS = [(poll, name) for poll in (1, 3, 4) for name in "abcd"]
EXPECTED_REJECTS = [(1, "charts"), (2, "channels"), (3, "comments")]


@pytest.fixture
def tables(make_tables):
    return make_tables(
        videos=[video("a"), video("b")],
        poll_markers=[marker(poll_id) for poll_id in (1, 2, 3, 4)],
        chart_responses=[
            *(chart(1, "bc"), chart(1, "cd", "GB"), chart(1, "e", "JP", error="quota")),
            *(chart(2, "de"), chart(3, "cd"), chart(5, "e")),
        ],
        video_responses=[
            *(
                make_details_response(1, "bce", "first", hours=8.5),
                make_details_response(1, "c", "retry"),
            ),
            *(
                make_details_response(2, "de", "second"),
                make_details_response(3, "cd", "third"),
                make_details_response(5, "e"),
            ),
        ],
        channel_responses=[
            make_response(
                1,
                [
                    {
                        "id": "channel of c",
                        "statistics": {"subscriberCount": n},
                        "snippet": {},
                    }
                    for n in "12"
                ],
            ),
            make_response(2, None, error="quota"),
        ],
        comment_responses=[
            make_comments_response(1, "c", [("good", 3)]),
            *(
                make_comments_response(3, "d", [("good", 3)]),
                make_comments_response(3, "d", [], error="disabled"),
            ),
        ],
        counter_responses=[
            counters(poll_id, ALL_VIDEO_VIEWS) for poll_id in (1, 2, 3, 4, 5)
        ],
        sentiment_lexicon=[{"token": "good", "valence": 2.0, "kind": "word"}],
    )


@pytest.fixture
def store(spark, tables, tmp_path):
    return Store(spark, str(tmp_path)).create_tables(starting_from=tables)


def run_ingest(store, tables, poll_filter: str = "true"):
    return ingest_polls(
        store,
        tables.read("poll_markers").filter(poll_filter),
        read_feeds(tables),
        tables.lexicon,
    )


def assert_polls_ingested_exactly_once(store):
    assert (
        values(
            store.scan_table(CATALOGUE, POLLED, with_poll_id=True),
            "video_id",
            "poll_id",
            "title",
        )
        == EXPECTED_ADDED_VIDEOS
    )
    assert (
        values(store.scan_table(HISTORY, with_poll_id=True), "poll_id", "video_id")
        == EXPECTED_SNAPSHOTS
    )
    assert values(store.scan_table(FEED_REJECTS), "poll_id", "feed") == EXPECTED_REJECTS
    assert values(store.scan_table(POLL_LOG)) == [
        (1, "applied", 2, 3, 0, 2, 2, 0, 0, 2, 4, 1, 4),
        (2, "aborted", *[None] * 11),
        (3, "applied", 3, 2, 0, 2, 0, 0, 0, 1, 4, 1, 4),
        (4, "applied", 4, 0, 0, 0, 0, 0, 0, 0, 4, 0, 4),
    ]


def test_ingest_is_idempotent(store, tables):
    assert run_ingest(store, tables).count() == 4
    assert run_ingest(store, tables).isEmpty()
    assert_polls_ingested_exactly_once(store)
    added_df = store.scan_table(CATALOGUE, POLLED)
    assert values(
        added_df,
        "video_id",
        "subscriber_count",
        "channel_keywords",
        *schemas.COMMENT_COLUMNS,
        "added_at"
    ) == [
        ("c", 2, "", 0.4588, 0.0, 3.0, "2024-05-01T08:30:00.000000"),
        ("d", 0, None, 0.0, 0.0, 0.0, "2024-05-01T00:00:00.000000"),
    ]


def test_incremental_ingest_and_consolidation_match_single_run(store, tables):
    run_ingest(store, tables, "poll_id = 1")
    run_ingest(store, tables)
    assert_polls_ingested_exactly_once(store)
    consolidate_store(store)
    assert_polls_ingested_exactly_once(store)
    assert sum(part.origin == POLLED for part in store.manifest().parts) == 4


def test_retry_recovers_from_failure_between_writes(
    store, tables, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LoadTransaction, "append_statistics", raise_connection_error)
        run_ingest(store, tables)
    assert list((tmp_path / CATALOGUE).glob("*/part-*"))
    assert values(store.known_video_ids()) == ["a", "b"]

    run_ingest(store, tables)
    assert_polls_ingested_exactly_once(store)


def test_failure_during_validation_leaves_manifest_unchanged(
    store, tables, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    initial_manifest = store.manifest()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LoadTransaction, "append", raise_connection_error)
        run_ingest(store, tables)
    assert store.manifest() == initial_manifest


def test_flatten_videos_produces_few_optimizer_constraints(tables):
    flat_df = flatten_videos(extract_valid_items(tables.read(VIDEOS.table), VIDEOS))
    assert flat_df._jdf.queryExecution().optimizedPlan().constraints().size() < len(
        flat_df.columns
    )


def test_ingest_spark_job_count_is_bounded(spark, sample_dir):
    with recorded(spark) as run:
        queries.ingest_polls(spark, sample_dir)
    assert run.n_jobs <= 33
