"""Tests for the streaming jobs, restarting each job from its checkpoint between input batches."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from tests.rows import chart, counters, snapshot, values, video
from viewtide.schemas import TABLES
from viewtide.streaming import queries
from viewtide.streaming.charts import (
    ChartCounterJoin,
    ChartLeaders,
    ChartSessions,
    NewVideoIds,
)
from viewtide.streaming.job import read_stream


def write_to_inbox(inbox_dir, table: str, rows: list[dict]) -> str:
    table_dir = inbox_dir / table
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])),
        table_dir / f"{uuid.uuid4()}.parquet",
    )
    return str(table_dir)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows, run a new job instance until all available data is processed, and return the job."""

    def run_job(job_class, *static_inputs, **rows_by_table):
        streams = [
            read_stream(spark, table, write_to_inbox(tmp_path, table, rows))
            for table, rows in rows_by_table.items()
        ]
        job = job_class(spark, str(tmp_path / "job"))
        job.start(*streams, *static_inputs).awaitTermination()
        return job

    return run_job


def test_new_video_ids_are_deduplicated_regardless_of_delay(deliver, make_tables):
    known_videos = make_tables(videos=[video("a")]).videos
    deliver(NewVideoIds, known_videos, chart_responses=[chart(2, "abb")])
    job = deliver(
        NewVideoIds, known_videos, chart_responses=[chart(9, "bc", "JP", hours=9000)]
    )
    assert values(job.result()) == [("b", 2, "US"), ("c", 9, "JP")]


def test_video_outside_top_ten_retains_points(deliver):
    deliver(ChartLeaders, chart_responses=[chart(1, "abcdefghijk")])
    leaders = deliver(ChartLeaders, chart_responses=[chart(2, "k")]).result()
    assert (
        values(leaders.where("leader_rank = 1"), "video_id", "points", "entry_count")
        == [("k", 90, 2)] * 4
    )
    assert set(values(leaders, "video_id")) == set("abcdefghik")


def test_late_chart_merges_two_sessions(deliver):
    job = deliver(
        ChartSessions, chart_responses=[chart(1, "a"), chart(3, "a", hours=48)]
    )
    assert values(job.result(), "entry_count", "region_count") == [(1, 1), (1, 1)]
    job = deliver(ChartSessions, chart_responses=[chart(2, "a", "JP", hours=24)])
    assert values(job.result(), "entry_count", "region_count") == [(3, 2)]


def test_join_handles_either_side_arriving_first(deliver):
    early_counters = [counters(2, {"b": "8"}), counters(1, {"a": "1"}, hours=11 / 60)]
    job = deliver(
        ChartCounterJoin,
        chart_responses=[chart(1, "a")],
        counter_responses=early_counters,
    )
    assert values(job.result(), "video_id", "view_count") == [("a", None)]
    late_counters = [counters(1, {"a": "5"}, hours=10 / 60)]
    job = deliver(
        ChartCounterJoin,
        chart_responses=[chart(2, "b")],
        counter_responses=late_counters,
    )
    assert values(job.result(), "video_id", "view_count") == [("a", 5), ("b", 8)]


def test_join_keeps_only_dedupe_state_and_is_idempotent_on_batch_replay(
    spark, tmp_path, deliver
):
    deliver(
        ChartCounterJoin,
        chart_responses=[chart(1, "ab")],
        counter_responses=[counters(1, {"a": "5"})],
    )
    # Remove the commit log to simulate a crash just before the commit, so the batch is replayed.
    (tmp_path / "job/checkpoint/commits").rename(tmp_path / "lost-commits")
    late_rows = {"chart_responses": [], "counter_responses": [counters(1, {"a": "6"})]}
    job = ChartCounterJoin(spark, str(tmp_path / "job"))
    query = job.start(
        *(
            read_stream(spark, table, write_to_inbox(tmp_path, table, rows))
            for table, rows in late_rows.items()
        )
    )
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]
    assert {
        operator.operatorName for operator in query.lastProgress.stateOperators
    } == {"dedupe"}
    assert values(job.result(), "video_id", "view_count") == [
        ("a", 5),
        ("a", 6),
        ("b", None),
    ]
