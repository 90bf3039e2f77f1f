"""Tests for the CLI and the full refresh pipeline."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.rows import chart, counters, make_details_response, marker, values, video
from viewtide.cli import main
from viewtide.plans.refresh import (
    JobFailedError,
    RawFiles,
    RefreshPipeline,
    summarize_exported_videos,
)
from viewtide.schemas import TABLES
from viewtide.sources.outputs import published
from viewtide.sources.store import HISTORY, Store


@pytest.fixture
def inputs(make_tables):
    return make_tables(
        poll_markers=[marker(1)],
        chart_responses=[chart(1, "a")],
        video_responses=[make_details_response(1, "a")],
        counter_responses=[counters(1, {"a": "50"}, hours=30)],
        legacy_master=[
            {
                "line_no": 1,
                "video_id": "old",
                "title": "Old one",
                "video_published_at": "2023-10-01",
            }
        ],
        legacy_daily=[
            {
                "line_no": 1,
                "video_id": "old",
                "fetch_date": "2023-10-05",
                "view_count": "10",
            }
        ],
    )


def test_refresh_is_idempotent(spark, inputs, tmp_path):
    for _ in range(2):
        assert (
            main(["refresh", "--input", inputs.folder, "--output", str(tmp_path)]) == 0
        )
        features_df = spark.read.parquet(published(spark, f"{tmp_path}/features"))
        assert values(features_df, "video_id", "views_per_day", "will_trend") == [
            ("a", 25.0, 1),
            ("old", 2.0, 0),
        ]
        assert values(spark.read.text(published(spark, f"{tmp_path}/corpus"))) == [
            "a title ",
            "old one ",
        ]


def test_query_accepts_store_as_input(spark, inputs, tmp_path):
    assert (
        main(
            [
                "refresh",
                "--input",
                inputs.folder,
                "--output",
                str(tmp_path),
                "--jobs",
                "create",
                "backfill",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "video_labels",
                f"--input={tmp_path}/store",
                f"--output={tmp_path}/labels",
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/labels")) == [
        ("old", 1, 10, 4, 1, "Standard")
    ]


def test_missing_input_path_does_not_create_store(spark, tmp_path):
    assert main(["refresh", f"--input={tmp_path}/typo", f"--output={tmp_path}"]) == 1
    assert not (tmp_path / "store").exists()


def test_failed_job_stops_downstream_jobs(spark, inputs, tmp_path):
    # Simulate a corrupt input file.
    Path(inputs.path("legacy_daily")).write_text("not Parquet")
    with pytest.raises(JobFailedError, match="'backfill' failed"):
        RefreshPipeline(spark, inputs.folder, str(tmp_path)).run(
            ["corpus", "backfill", "create"]
        )
    assert not (tmp_path / "corpus").exists()
    assert Store(spark, str(tmp_path / "store")).known_video_ids().isEmpty()


def test_ingests_landing_files_into_store(spark, inputs, tmp_path):
    responses = {
        "charts": chart(1, "a"),
        "videos": make_details_response(1, "a"),
        "counters": counters(1, {"a": "50"}),
    }
    for feed, response in responses.items():
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / "poll-1.jsonl").write_text(
            2 * (json.dumps(response, default=str) + "\n")
        )
    tables_dir = str(tmp_path / "tables")
    store_dir = str(tmp_path / "store")
    for name in ("poll_markers", "sentiment_lexicon"):
        inputs.read(name).write.parquet(f"{tables_dir}/{name}.parquet")

    assert (
        main(
            [
                "parse-landing",
                "--landing",
                str(tmp_path / "landing"),
                "--output",
                tables_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "follow",
                "--input",
                tables_dir,
                "--store",
                store_dir,
                "--progress",
                str(tmp_path / "progress"),
            ]
        )
        == 0
    )
    assert main(["consolidate", "--store", store_dir]) == 0

    assert values(Store(spark, store_dir).known_video_ids()) == ["a"]
    assert values(Store(spark, store_dir).scan_table(HISTORY)) == [
        ("a", "2024-05-01T00:00:00.000000", 50, 0, 0)
    ]


def write_landing_files(landing_dir: Path, poll_id: int, video_id: str) -> None:
    views = {video_id: str(poll_id)}
    responses = {
        "charts": chart(poll_id, views),
        "videos": make_details_response(poll_id, views),
        "counters": counters(poll_id, views),
    }
    for feed, response in responses.items():
        (landing_dir / feed).mkdir(parents=True, exist_ok=True)
        line = json.dumps(response | {"response_id": None}, default=str)
        (landing_dir / feed / f"poll-{poll_id}.jsonl").write_text(line + "\n")


def test_parse_landing_appends_batches_and_deduplicates_redelivered_lines(
    spark, tmp_path
):
    for batch, poll_id, video_id in [
        ("first", 1, "a"),
        ("second", 2, "b"),
        ("both", 1, "a"),
        ("both", 2, "b"),
    ]:
        write_landing_files(tmp_path / batch, poll_id, video_id)
    for batch in ("first", "second", "both"):
        assert (
            main(
                [
                    "parse-landing",
                    f"--landing={tmp_path}/{batch}",
                    f"--output={tmp_path}/tables",
                ]
            )
            == 0
        )
    responses_df = spark.read.parquet(f"{tmp_path}/tables/counter_responses.parquet")
    assert values(responses_df, "response_id", "poll_id") == [(2, 1), (4, 2)]


def test_refresh_from_landing_files_only_skips_backfill(
    spark, inputs, tmp_path, caplog, capsys
):
    write_landing_files(tmp_path / "landing", 7, "a")
    lexicon_path = inputs.path("sentiment_lexicon")
    assert (
        main(
            [
                "refresh",
                f"--landing={tmp_path}/landing",
                f"--lexicon={lexicon_path}",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert "skipping the backfill" in caplog.text
    assert main(["locate", f"--export={tmp_path}/features"]) == 0
    assert values(
        spark.read.parquet(capsys.readouterr().out.strip()), "video_id", "view_count"
    ) == [("a", 7)]


def test_refresh_from_landing_files_and_csv_exports(spark, inputs, tmp_path):
    # Synthetic exports with a stale row for the polled video, a video without snapshots and a repeated header.
    master = [
        ",".join(TABLES["legacy_master"].names[1:]),
        'old,"Old, ""one""",c,C,2023-10-01,1,pop|12" vinyl,60,5',
        "a,Stale,c,C,2023-10-01,1,pop,60,5",
        "unseen,Unseen,c,C,2023-10-01,1,pop,60,5",
    ]
    header = "video_id,fetch_date,view_count,like_count,comment_count"
    daily = [
        header,
        "old,2023-10-03,4,,",
        header,
        "old,2023-10-05,5.0,,",
        "old,2023-10-05,99,,",
        "a,someday,80,,",
    ]
    for name, lines in {"master": master, "daily": daily}.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    write_landing_files(tmp_path / "landing", 7, "a")
    export_paths = f"{tmp_path}/master.csv", f"{tmp_path}/daily.csv"
    raw_files = RawFiles(
        f"{tmp_path}/landing", inputs.path("sentiment_lexicon"), *export_paths
    )
    pipeline = RefreshPipeline(spark, None, f"{tmp_path}/out", raw_files)
    results = pipeline.run()
    # Weighted by snapshot count, the peak view counts are 5, 5 and 7, giving bucket edges of 5, 6 and 6.6.
    assert values(
        summarize_exported_videos(
            pipeline.store, results["features"], results["corpus"]
        )
    ) == [
        ("a", "poll", 1, 7, 0, 1, "Viral", "a title "),
        ("old", "legacy", 2, 5, 4, 0, "Standard", "old one pop 12 vinyl"),
    ]


def test_follow_seeds_new_store_from_input_catalogue(spark, make_tables, tmp_path):
    tables = make_tables(
        videos=[video("a")],
        poll_markers=[marker(1)],
        counter_responses=[counters(1, {"a": "5"})],
    )
    for name in TABLES:
        tables.read(name).write.parquet(f"{tmp_path}/in/{name}.parquet")
    assert (
        main(
            [
                "follow",
                f"--input={tmp_path}/in",
                f"--store={tmp_path}/store",
                f"--progress={tmp_path}/at",
            ]
        )
        == 0
    )
    assert values(
        Store(spark, f"{tmp_path}/store").scan_table(HISTORY), "video_id", "view_count"
    ) == [("a", 5)]


def test_repeated_import_fails_without_merge_flag(spark, tmp_path):
    header = "video_id,title,channel_id,channel_title,video_published_at,category_id,tags,duration_seconds"
    (tmp_path / "videos.csv").write_text(
        f"{header},subscriber_count\na,Title,c,C,2023-10-01,1,pop,60,5\n"
    )
    (tmp_path / "daily.csv").write_text(
        "video_id,fetch_date,view_count,like_count,comment_count\na,2023-10-02,3,2,1\n"
    )
    store_dir = str(tmp_path / "store")
    command = [
        "import-csv",
        f"--videos={tmp_path}/videos.csv",
        f"--daily={tmp_path}/daily.csv",
        f"--store={store_dir}",
    ]
    assert [
        main(command),
        main(command),
        main([*command, "--merge", "--split-daily"]),
    ] == [0, 1, 0]
    assert values(Store(spark, store_dir).scan_table(HISTORY)) == [
        ("a", "2023-10-02", 3, 2, 1)
    ]


def test_query_does_not_overwrite_existing_output(spark, inputs, tmp_path):
    command = [
        "query",
        "discover_videos",
        "--input",
        inputs.folder,
        "--output",
        str(tmp_path / "report"),
    ]
    assert main(command) == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert values(spark.read.parquet(str(tmp_path / "report"))) == [
        ("a", "new", 1, 1, 1)
    ]
