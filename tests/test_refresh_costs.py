"""Tests that a refresh avoids unnecessary per-row work on a large history table."""

import pyarrow.parquet as pq

from tests.executions import recorded
from tests.rows import snapshot, values, video
from viewtide.plans.backfill import merge_legacy
from viewtide.plans.exports import write_features
from viewtide.sources.store import HISTORY, LEGACY, Store


def test_repeated_feature_text_compresses_without_dictionary_encoding(
    make_tables, tmp_path
):
    text = " ".join(f"word{n}" for n in range(200))
    history = [snapshot("a", hours, hours) for hours in range(500)]
    tables = make_tables(
        videos=[video("a", description=text)], video_statistics=history
    )
    assert (
        values(
            write_features(tables.videos, tables.snapshots, str(tmp_path)),
            "description",
        )
        == [text] * 500
    )
    largest_file = max(
        map(pq.read_metadata, tmp_path.rglob("*.parquet")),
        key=lambda metadata: metadata.num_rows,
    )
    columns = {
        column["path_in_schema"]: column
        for column in largest_file.row_group(0).to_dict()["columns"]
    }
    assert not columns["description"]["has_dictionary_page"]
    assert columns["description"]["total_compressed_size"] < len(text)
    assert all(
        columns[name]["statistics"]["has_min_max"]
        for name in ("video_id", "view_count")
    )


def test_merge_pushes_down_date_filter_and_matches_across_time_zones(
    spark, make_tables, tmp_path
):
    stored_timestamps = [
        "2024-01-09T06:00:00-18:00",
        "2024-01-13 17:00:00+18:00",
        "2024-06-01",
        "junk",
        None,
    ]
    legacy_timestamps = ["2024-01-10", "2024-01-11", "2024-01-12T23:00:00"]
    tables = make_tables(
        video_statistics=[
            {"video_id": "a", "fetch_timestamp": ts} for ts in stored_timestamps
        ],
        legacy_daily=[
            {"line_no": n, "video_id": "a", "fetch_date": ts}
            for n, ts in enumerate(legacy_timestamps)
        ],
    )
    store = Store(spark, str(tmp_path)).create_tables(starting_from=tables)
    with recorded(spark) as recording:
        merge_legacy(store, tables.read("legacy_master"), tables.read("legacy_daily"))
    assert values(store.scan_table(HISTORY, LEGACY), "fetch_timestamp") == [
        "2024-01-11"
    ]
    (scan,) = recording.scans("/video_statistics.parquet")
    assert "GreaterThanOrEqual(fetch_timestamp,2024-01-09)" in scan
