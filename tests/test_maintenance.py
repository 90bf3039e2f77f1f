"""Tests for the jobs that maintain derived tables, covering reruns and incremental updates."""

from datetime import date

import pytest

from tests.rows import make_response, snapshot, values, video
from viewtide.feeds.flatten import build_channel_lookup
from viewtide.plans import channels, relabel
from viewtide.plans.compaction import compact_snapshots
from viewtide.sources.outputs import published


def test_channel_upsert_ignores_stale_and_replayed_polls(spark, make_tables, tmp_path):
    def make_channel_response(poll_id: int, channel_ids: str) -> dict:
        statistics = {"subscriberCount": str(100 * poll_id)}
        return make_response(
            poll_id,
            [
                {"id": channel_id, "statistics": statistics, "snippet": {}}
                for channel_id in channel_ids
            ],
        )

    catalogue = [
        video(name, channel_id=name, subscriber_count=1, channel_country="US")
        for name in "ab"
    ]
    tables = make_tables(
        videos=catalogue,
        channel_responses=[
            make_channel_response(1, "bcd"),
            make_channel_response(2, "bc"),
        ],
    )
    lookup_df = build_channel_lookup(tables.read("channel_responses"))
    table = channels.open_channel_table(spark, str(tmp_path))
    for poll_filter in ("poll_id = 2", "poll_id = 1", "true"):
        current_df = channels.upsert_channels(
            table, tables.videos, lookup_df.filter(poll_filter)
        )
    assert values(
        current_df,
        "channel_id",
        "subscriber_count",
        "channel_country",
        "last_poll_id",
        "action",
    ) == [
        ("a", 1, "US", None, "kept"),
        ("b", 200, None, 2, "updated"),
        ("c", 200, None, 2, "inserted"),
        ("d", 100, None, 1, "inserted"),
    ]


def test_compaction_rerun_overwrites_day_partitions(spark, make_tables, tmp_path):
    invalid_rows = [snapshot(None, 1, 5), {"video_id": "a", "fetch_timestamp": "junk"}]
    initial_rows = [
        snapshot("a", 1, 5),
        snapshot("a", 1, 5),
        snapshot("a", 25, 7),
        *invalid_rows,
    ]
    for history in (initial_rows, [*initial_rows, snapshot("a", 1, 6)]):
        summary_df = compact_snapshots(
            make_tables(video_statistics=history).snapshots, str(tmp_path)
        )
    assert values(summary_df, "fetch_day", "rows_in", "rows_kept") == [
        (date(2024, 5, 1), 3, 2),
        (date(2024, 5, 2), 1, 1),
    ]
    assert (tmp_path / "by_day" / "fetch_day=2024-05-02").is_dir()
    quarantine_df = spark.read.parquet(published(spark, f"{tmp_path}/quarantine"))
    assert values(quarantine_df, "reason") == ["bad_fetch_timestamp", "no_video_id"]


def test_merge_increment_is_idempotent(spark, make_tables, tmp_path):
    videos_df = make_tables(videos=[video(video_id) for video_id in "abcd"]).videos
    initial_df = make_tables(
        video_statistics=[
            snapshot("a", 1, 10),
            snapshot("b", 1, 20),
            snapshot("c", 1, 90),
        ]
    ).snapshots
    new_rows = [
        snapshot("a", 49, 10),
        snapshot("b", 49, 21),
        snapshot("d", 49, 500),
        snapshot("d", 50, 500),
    ]
    increment_df = make_tables(video_statistics=new_rows).snapshots
    table = relabel.open_peak_table(spark, str(tmp_path))
    for increment_id, snapshots_df in [
        (0, initial_df),
        (1, increment_df),
        (1, increment_df),
    ]:
        relabel.merge_increment(table, snapshots_df, increment_id)

    changes_df = relabel.compute_label_changes(table, videos_df, 1)
    assert values(
        changes_df,
        "video_id",
        "snapshot_count",
        "days_to_peak",
        "will_trend",
        "change_kind",
    ) == [
        ("a", 2, 0, 0, "same"),
        ("b", 2, 2, 0, "peak_raised"),
        ("c", 1, 0, 0, "relabelled"),
        ("d", 2, 2, 1, "new"),
    ]
    with pytest.raises(ValueError, match="already merged"):
        relabel.merge_increment(table, initial_df, 0)


def test_retains_snapshots_for_late_arriving_video(spark, make_tables, tmp_path):
    table = relabel.open_peak_table(spark, str(tmp_path))
    for increment_id, row in enumerate(
        [snapshot("late", 1, 900), snapshot("late", 49, 100)]
    ):
        relabel.merge_increment(
            table, make_tables(video_statistics=[row]).snapshots, increment_id
        )
    assert relabel.compute_label_changes(table, make_tables().videos, 1).isEmpty()
    changes_df = relabel.compute_label_changes(
        table, make_tables(videos=[video("late")]).videos, 1
    )
    assert values(changes_df, "snapshot_count", "peak_view_count", "days_to_peak") == [
        (2, 900, 0)
    ]
