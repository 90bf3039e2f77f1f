"""Tests for storage layout optimizations: sorted ids, bucketing, poll range partitions and manifest row counts."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from tests.executions import recorded
from tests.rows import chart, counters, make_details_response, marker, values, video
from tests.test_streaming import write_to_inbox
from viewtide import schemas
from viewtide.features.table import build_features
from viewtide.feeds.responses import CHARTS, read_feeds
from viewtide.operators import probe
from viewtide.operators.probe import rows_with_keys
from viewtide.operators.rows import union_all
from viewtide.plans import consolidation
from viewtide.plans.consolidation import consolidate_store, compact_small_loads
from viewtide.plans.exports import write_store_features
from viewtide.plans.landing import parse_landing, partition_feeds
from viewtide.sources.poll_ranges import POLLS_PER_RANGE
from viewtide.sources.scratch import stage
from viewtide.sources.store import (
    CATALOGUE,
    HISTORY,
    POLLED,
    STORED,
    LoadTransaction,
    Store,
)
from viewtide.sources.tables import Tables, empty_table
from viewtide.streaming.charts import NewVideoIds
from viewtide.streaming.job import read_stream
from viewtide.streaming.polls import PollIngest


def _pad_to_schema(df, table: str):
    return union_all([empty_table(df.sparkSession, schemas.TABLES[table]), df])


def _make_hashed_ids(spark, *bounds: int):
    return spark.range(*bounds).select(F.hex(xxhash64("id")).alias("video_id"))


def _count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_id_lookup_scans_fraction_of_large_catalogue(spark, tmp_path):
    load = LoadTransaction(store := Store(spark, str(tmp_path)), STORED)
    load.append_videos(_pad_to_schema(_make_hashed_ids(spark, 1_500_000), CATALOGUE))
    load.publish()
    keys_df = _make_hashed_ids(spark, 1_499_850, 1_500_100)
    assert values(store.known_video_ids(among=keys_df)) == values(
        _make_hashed_ids(spark, 1_499_850, 1_500_000)
    )
    with rows_with_keys(store.known_video_ids(), keys_df) as matched_df:
        # At most one Parquet page is read per id, regardless of catalogue size.
        assert 150 <= _count_scanned_rows(matched_df) <= 250 * 1000


@pytest.mark.parametrize("most_pushed", [0, probe.MOST_PUSHED_KEYS])
def test_key_lookup_matches_semi_join_with_and_without_pushdown(
    spark, monkeypatch, most_pushed
):
    monkeypatch.setattr(probe, "MOST_PUSHED_KEYS", most_pushed)
    edge_case_df = spark.range(1).select(
        explode(lit(["", "') OR ('", "a\\", "東京", " A", None])).alias("video_id")
    )
    table_df = stage(
        _make_hashed_ids(spark, 5000).union(edge_case_df).union(edge_case_df)
    )
    keys_df = (
        _make_hashed_ids(spark, 3000, 7000).union(edge_case_df).union(edge_case_df)
    )
    with rows_with_keys(table_df, keys_df) as matched_df:
        assert values(matched_df) == values(
            table_df.join(keys_df, "video_id", "left_semi")
        )


def test_small_batch_does_not_shuffle_catalogue_or_emitted_ids(
    spark, make_tables, tmp_path, without_broadcasts
):
    catalogue_df = make_tables(videos=[video("a")]).videos
    for poll_id, ids in enumerate(["ab", "abc"]):
        stream = read_stream(
            spark,
            "chart_responses",
            write_to_inbox(tmp_path, "chart_responses", [chart(poll_id, ids)]),
        )
        with recorded(spark) as run:
            (job := NewVideoIds(spark, f"{tmp_path}/job")).start(
                stream, catalogue_df
            ).awaitTermination()
    assert values(job.result(), "video_id", "poll_id") == [("b", 0), ("c", 1)]
    for table in ("/videos.parquet", "/emitted/"):
        (scan,) = run.scans(table)
        assert "PushedFilters: [In(video_id, [a,b,c])]" in scan
        assert not run.shuffles_rows_of(table)


def test_features_join_bucketed_history_without_shuffle_and_spread_hot_key(
    spark, configure, tmp_path, without_broadcasts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = Store(spark, f"{tmp_path}/store")
    row_id = col("id")
    videos_df = spark.range(500).select(
        row_id.cast("string").alias("video_id"), lit("2024-05-01").alias("published_at")
    )
    history_df = spark.range(9000).select(
        when(row_id % 3 == 0, 0)
        .otherwise(row_id % 520)
        .cast("string")
        .alias("video_id"),
        lit("2024-05-03").alias("fetch_timestamp"),
        row_id.alias("view_count"),
    )
    for origin, predicate in [
        (STORED, "view_count < 5000"),
        (POLLED, "view_count BETWEEN 5000 AND 8900"),
    ]:
        load = LoadTransaction(store, origin)
        load.append_videos(
            _pad_to_schema(videos_df.filter(lit(origin == STORED)), CATALOGUE)
        )
        load.append_statistics(_pad_to_schema(history_df.filter(predicate), HISTORY))
        load.publish()
    consolidate_store(store, n_buckets=5)
    load = LoadTransaction(store, POLLED)
    load.append_statistics(
        _pad_to_schema(history_df.filter("view_count > 8900"), HISTORY)
    )
    load.publish()

    with recorded(spark) as run:
        features_df = write_store_features(store, f"{tmp_path}/features")
    columns = (
        "video_id",
        "view_count",
        "peak_view_count",
        "performance_bucket",
        "views_per_day",
    )
    expected_df = build_features(
        _pad_to_schema(videos_df, CATALOGUE), _pad_to_schema(history_df, HISTORY)
    )
    assert values(features_df, *columns) == values(expected_df, *columns)
    parts = store.manifest().parts_of(HISTORY)
    assert sorted(
        (bool(part.buckets), run.shuffles_rows_of(part.path)) for part in parts
    ) == ([(False, True)] * 3 + [(True, False)] * 2)
    assert sum(part.rows for part in parts if part.buckets) > 5900
    hot_rows_per_file = Counter(
        values(features_df.filter("video_id = '0'"), "_metadata.file_name")
    )
    assert max(hot_rows_per_file.values()) < hot_rows_per_file.total() / 2
    assert spark.catalog.listTables() == []


def test_poll_batch_prunes_feed_partitions(spark, make_tables, tmp_path):
    video_by_poll = {i * POLLS_PER_RANGE: video_id for i, video_id in enumerate("abcd")}
    unpartitioned = make_tables(
        videos=[video("z")],
        chart_responses=[
            chart(poll_id, video_id) for poll_id, video_id in video_by_poll.items()
        ],
        video_responses=[
            make_details_response(poll_id, video_id)
            for poll_id, video_id in video_by_poll.items()
        ],
        counter_responses=[
            counters(poll_id, {video_id: "1"})
            for poll_id, video_id in video_by_poll.items()
        ],
    )
    landing = partition_feeds(unpartitioned, f"{tmp_path}/landing")
    assert values(landing.read("chart_responses")) == values(
        unpartitioned.read("chart_responses")
    )
    store = Store(spark, f"{tmp_path}/store").create_tables(starting_from=unpartitioned)
    for batch in ([*video_by_poll][:3], [*video_by_poll][3:]):
        markers = read_stream(
            spark,
            "poll_markers",
            write_to_inbox(tmp_path, "poll_markers", list(map(marker, batch))),
        )
        with recorded(spark) as run:
            PollIngest(store, landing, f"{tmp_path}/job").start(
                markers
            ).awaitTermination()
    assert values(store.known_video_ids()) == list("abcdz")
    assert values(store.scan_table("poll_log"), "known_count") == [1, 2, 3, 4]
    scans = run.scans("_responses.parquet")
    assert scans and all(
        "(1 paths)" in scan and "/poll_range=3]" in scan for scan in scans
    )
    # The manifest records the catalogue row count and the polls in each poll log part,
    # so the key lookup is the only scan of either table.
    assert (len(run.scans("/videos.parquet")), run.scans("/poll_log/")) == (1, [])


def test_sparse_poll_ids_share_partitions_and_are_all_read(make_tables, tmp_path):
    poll_ids = [i * 3_600_000 for i in range(-20, 100)]
    unpartitioned = make_tables(
        chart_responses=[chart(poll_id, "a") for poll_id in poll_ids],
        poll_markers=list(map(marker, poll_ids)),
    )
    landing = partition_feeds(unpartitioned, f"{tmp_path}/landing")
    assert len(landing.read("chart_responses").inputFiles()) <= 8
    for batch, max_files in [
        (poll_ids, 8),
        (poll_ids[40:80], 4),
        (poll_ids[7:8], 1),
        ([poll_ids[0], poll_ids[-1]], 2),
    ]:
        in_batch = col("poll_id").isin(batch)
        charts_df = read_feeds(
            landing, unpartitioned.read("poll_markers").filter(in_batch)
        )[CHARTS]
        assert values(charts_df.filter(in_batch), "poll_id") == batch
        assert len(charts_df.inputFiles()) <= max_files


def test_parse_landing_scans_only_partitions_of_incoming_polls(
    spark, make_tables, tmp_path
):
    output = Tables(spark, str(tmp_path))
    for poll_id in (0, POLLS_PER_RANGE):
        line = {
            "line_id": 1,
            "feed": "charts",
            "raw_line": json.dumps(chart(poll_id, "a"), default=str),
        }
        with recorded(spark) as run:
            parse_landing(
                make_tables(landing_lines=[line]).read("landing_lines"), output
            ).collect()
    assert all(
        "/poll_range=1]" in scan for scan in run.scans("chart_responses.parquet")
    )
    assert values(output.read("chart_responses"), "response_id", "poll_id") == [
        (1, 0),
        (2, POLLS_PER_RANGE),
    ]


def test_compacts_small_loads_and_preserves_manifest_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(consolidation, "MERGED_AT_ONCE", 3)
    store = Store(spark, str(tmp_path))
    for poll_id in range(7):
        load = LoadTransaction(store, POLLED)
        load.append(
            CATALOGUE,
            _pad_to_schema(_make_hashed_ids(spark, poll_id, poll_id + 1), CATALOGUE),
        )
        load.publish()
        compact_small_loads(store)
        assert len(store.manifest().parts) < 3
    with recorded(spark) as run:
        assert LoadTransaction(store, POLLED).row_count(CATALOGUE) == 7
    assert run.n_jobs == 0
    assert values(store.known_video_ids()) == values(_make_hashed_ids(spark, 7))
