"""Tests for the CSV backfill. All file contents are synthetic."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.rows import values, video
from viewtide import schemas
from viewtide.plans.backfill import (
    find_import_conflicts,
    import_legacy,
    merge_legacy,
    read_exports,
)
from viewtide.sources.store import (
    CATALOGUE,
    HISTORY,
    LEGACY_REJECTS,
    CatalogueKeyError,
    Store,
)
from viewtide.sources.text_files import read_legacy_csv

SPECIAL_CHARS_TITLE = ' One, "two"\nthree\\ '


def write_csv(
    path: Path, rows: list[dict], columns: list[str], line_end: str = "\n"
) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.fixture
def exports(spark, tmp_path):
    master = [
        {
            "video_id": "a",
            "title": SPECIAL_CHARS_TITLE,
            "subscriber_count": "1200.0",
            "tags": "NA",
            "description": "gone",
        },
        {"video_id": "#N/A", "title": "no id"},
        {"video_id": "a", "title": "a later line", "tags": "pop"},
        {
            "video_id": "#NAME?",
            "subscriber_count": "hidden",
            "duration_seconds": "253.9",
        },
    ]
    daily = [
        {"video_id": "a", "fetch_date": "2024-01-01", "view_count": "12.0"},
        {"video_id": "a", "fetch_date": "2024-01-02", "view_count": "1,204"},
        {"video_id": "a", "fetch_date": "2024-01-02T00:00:00Z", "view_count": "99"},
        {"video_id": "z", "fetch_date": "someday", "view_count": "1"},
    ]

    def write_export(name: str, rows: list[dict], schema) -> str:
        return write_csv(
            tmp_path / name, rows, ["description", *reversed(schema.names[1:])]
        )

    paths = write_export("master.csv", master, schemas.LEGACY_MASTER), write_export(
        "daily.csv", daily, schemas.LEGACY_DAILY
    )
    return read_exports(spark, *paths)


@pytest.fixture
def store_in_use(spark, tmp_path, make_tables):
    history = [
        {
            "video_id": "a",
            "fetch_timestamp": "2024-01-01T05:30:00+05:30",
            "view_count": 10,
        }
    ]
    seed_tables = make_tables(
        videos=[video("a", title="stored")], video_statistics=history
    )
    return Store(spark, str(tmp_path / "store")).create_tables(
        starting_from=seed_tables
    )


def test_import_into_empty_store(spark, exports, tmp_path):
    store = Store(spark, str(tmp_path / "store")).create_tables()
    assert import_legacy(
        store, *exports, added_at=datetime(2024, 6, 1, 12, tzinfo=UTC)
    ) == (2, 4)
    columns = (
        "video_id",
        "title",
        "subscriber_count",
        "tags",
        "duration",
        "description",
        "added_at",
    )
    assert values(store.scan_table(CATALOGUE), *columns) == [
        ("#NAME?", None, None, None, "253.9", "", "2024-06-01T12:00:00.000000"),
        ("a", SPECIAL_CHARS_TITLE, 1200, None, None, "", "2024-06-01T12:00:00.000000"),
    ]
    assert values(store.scan_table(HISTORY), "view_count") == [1, 12, 99, None]
    assert values(store.scan_table(LEGACY_REJECTS), "export", "line_no", "reason") == [
        ("master", 2, "no_video_id")
    ]


def test_import_fails_without_writing_on_key_conflict(store_in_use, exports, tmp_path):
    manifest_before = store_in_use.manifest()
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(CatalogueKeyError, match="'a'"):
        import_legacy(store_in_use, *exports)
    assert (
        store_in_use.manifest() == manifest_before
        and set(tmp_path.rglob("*")) == files_before
    )
    assert values(find_import_conflicts(store_in_use, exports[0])) == [
        ("a", 2, 1, SPECIAL_CHARS_TITLE, "stored")
    ]


def test_merge_inserts_missing_rows_and_is_idempotent(store_in_use, exports):
    first, second = (values(merge_legacy(store_in_use, *exports)) for _ in range(2))
    assert first == [
        ("#NAME?", "inserted", 0, 0),
        ("a", "kept", 1, 2),
        ("z", "absent", 0, 1),
    ]
    assert second == [
        ("#NAME?", "kept", 0, 0),
        ("a", "kept", 0, 3),
        ("z", "absent", 0, 1),
    ]
    assert values(store_in_use.scan_table(CATALOGUE), "video_id", "title") == [
        ("#NAME?", None),
        ("a", "stored"),
    ]
    assert values(store_in_use.scan_table(HISTORY), "view_count") == [10, None]
    assert values(store_in_use.scan_table(LEGACY_REJECTS), "reason") == [
        "bad_fetch_date",
        "no_video_id",
    ]


def test_missing_column_raises(spark, tmp_path):
    path = write_csv(
        tmp_path / "daily.csv",
        [],
        ["video_id", "fetch_date", "view_count", "like_count"],
    )
    with pytest.raises(ValueError, match="comment_count"):
        read_legacy_csv(spark, path, schemas.LEGACY_DAILY)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_field_values_round_trip(spark, tmp_path, line_end):
    fields = [
        SPECIAL_CHARS_TITLE,
        "a\r\nb",
        "a\n\nb",
        '"',
        '""',
        "\\",
        '\\"',
        "# comment?",
        " ",
        "\t",
        "東京 😀",
        "x" * 50_000,
    ]
    path = write_csv(
        tmp_path / "cells.csv",
        [{"a": field, "b": field} for field in fields],
        ["a", "b"],
        line_end,
    )
    records_df = read_legacy_csv(
        spark, path, schemas.make_struct(a=schemas.TEXT, b=schemas.TEXT)
    )
    assert values(records_df) == [
        (line_no, field, field) for line_no, field in enumerate(fields, start=1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_preserve_file_order_across_splits(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    write_csv(tmp_path / "1.csv", [{"n": n} for n in range(1, 10)], ["n"], line_end)
    write_csv(tmp_path / "2.csv", [{"n": n} for n in range(10, 2000)], ["n"], line_end)
    records_df = read_legacy_csv(
        spark, str(tmp_path), schemas.make_struct(n=schemas.TEXT), multiline=False
    )
    assert values(records_df) == [(n, str(n)) for n in range(1, 2000)]
