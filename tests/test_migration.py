"""Tests for SQLite migration and archiving of lost videos, using synthetic databases."""

import sqlite3
from contextlib import closing
from datetime import timedelta
from pathlib import Path

import pytest

from tests.rows import T0, snapshot, values, video
from viewtide import schemas
from viewtide.cli import main
from viewtide.plans.archive import archive_lost_videos, get_video_locations
from viewtide.plans.consolidation import consolidate_store
from viewtide.plans.migration import migrate_database
from viewtide.sources import files
from viewtide.sources.sqlite_files import read_sqlite
from viewtide.sources.store import (
    ARCHIVED_HISTORY,
    CATALOGUE,
    HISTORY,
    CatalogueKeyError,
    LoadTransaction,
    Store,
)

VIDEOS = [
    video("a", title="", is_embeddable=1, duration=253, avg_comment_sentiment=1),
    video("b", made_for_kids=0),
]
HISTORY_ROWS = [snapshot("a", 1, 2**62 + 1)] * 2 + [
    snapshot(None, 1, 12.0),
    {"fetch_timestamp": "so\0mé\r\nday"},
]


def database(
    path: Path, videos: list[dict], statistics: list[dict], without: str = ""
) -> str:
    """Create a SQLite database and return its path.

    Each table has one extra column, followed by the schema's columns in reverse order, omitting `without`.
    No column has a declared type.
    """
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as connection, connection:
        for table, schema, rows in [
            ("videos", schemas.VIDEOS, videos),
            ("statistics", schemas.SNAPSHOTS, statistics),
        ]:
            columns = [
                "note",
                *(column for column in reversed(schema.names) if column != without),
            ]
            connection.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            insert_sql = f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})"
            connection.executemany(
                insert_sql, (list(map(row.get, columns)) for row in rows)
            )
    return str(path)


def test_migration_is_lossless_and_idempotent_across_file_splits(spark, tmp_path):
    path = database(tmp_path / "my data 100%.db", VIDEOS, HISTORY_ROWS)
    original_bytes = Path(path).read_bytes()
    store = Store(spark, f"{tmp_path}/store")
    assert main(["migrate", "--database", path, "--store", store.root]) == 0
    database(tmp_path / "parts/1.db", VIDEOS[:1], HISTORY_ROWS[1:])
    database(tmp_path / "parts/2.db", VIDEOS[1:], HISTORY_ROWS[:1])
    assert migrate_database(store, f"{tmp_path}/parts") == {
        CATALOGUE: (2, 0, 2),
        HISTORY: (4, 0, 4),
    }
    with pytest.raises(CatalogueKeyError):
        migrate_database(store, f"{tmp_path}/parts/1.db")

    columns = (
        "video_id",
        "title",
        "is_embeddable",
        "made_for_kids",
        "duration",
        "avg_comment_sentiment",
    )
    expected = [("a", "", True, None, "253", 1.0), ("b", None, None, False, None, None)]
    assert values(store.scan_table(CATALOGUE), *columns) == expected
    assert values(store.scan_table(HISTORY), "view_count") == [
        12,
        2**62 + 1,
        2**62 + 1,
        None,
    ]
    assert values(store.scan_table(HISTORY), "fetch_timestamp")[-1] == "so\0mé\r\nday"
    assert Path(path).read_bytes() == original_bytes


def test_migration_rejects_invalid_database_without_writing(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    with pytest.raises(ValueError, match="no such column: like_count"):
        migrate_database(
            store, database(tmp_path / "narrow.db", VIDEOS, [], without="like_count")
        )
    with pytest.raises(Exception, match="view_count holds 'hidden'"):
        migrate_database(
            store, database(tmp_path / "junk.db", VIDEOS, [snapshot("a", 1, "hidden")])
        )
    (tmp_path / "open.db-wal").touch()
    with pytest.raises(ValueError, match="log"):
        migrate_database(store, database(tmp_path / "open.db", VIDEOS, []))
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_read_sqlite_returns_all_rows_from_mounted_and_remote_files(
    spark, tmp_path, monkeypatch, is_mounted
):
    path = database(
        tmp_path / "large.db", [], [snapshot("a", 1, views) for views in range(1000)]
    )
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "UPDATE statistics SET rowid = rowid * 7919 WHERE rowid > 900"
        )
    if not is_mounted:
        monkeypatch.setattr(
            files, "qualified", lambda _, location: f"remote:{location}"
        )
    source = read_sqlite(
        spark, path, {"statistics": schemas.SNAPSHOTS}, rows_per_task=30
    )["statistics"]
    assert (source.n_rows, values(source.rows, "view_count")) == (
        1000,
        list(range(1000)),
    )


def test_archiving_is_atomic_and_succeeds_on_retry(
    spark, make_tables, tmp_path, monkeypatch
):
    history = [
        snapshot(video_id, hours, 5)
        for video_id, hours in [("lost", 1), ("lost", 1), ("edge", 24), ("orphan", 1)]
    ]
    history += [
        snapshot(None, 1, 5),
        snapshot("added", 1, 5),
        {"video_id": "lost", "fetch_timestamp": "junk"},
    ]
    videos = [
        video("lost"),
        video("edge"),
        video("unseen"),
        video("added", added_at="2024-06-01"),
    ]
    initial_tables = make_tables(videos=videos, video_statistics=history)
    store = Store(spark, str(tmp_path)).create_tables(starting_from=initial_tables)
    cutoff = T0 + timedelta(days=1)
    consolidate_store(store)
    initial_manifest = store.manifest()

    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LoadTransaction, "rewrite", raise_connection_error)
        archive_lost_videos(store, cutoff)
    assert store.manifest() == initial_manifest

    assert [archive_lost_videos(store, cutoff) for _ in range(2)] == [1, 0]
    assert store.manifest().version == initial_manifest.version + 1
    assert values(get_video_locations(store).drop("last_seen")) == [
        ("added", "store", 1, 0),
        ("edge", "store", 1, 0),
        ("lost", "archive", 0, 3),
        ("orphan", "orphan", 1, 0),
        ("unseen", "store", 0, 0),
    ]
    assert values(
        store.scan_table(HISTORY).union(store.scan_table(ARCHIVED_HISTORY))
    ) == values(initial_tables.snapshots)
