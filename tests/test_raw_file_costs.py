"""Tests that a refresh from raw files parses each export once and avoids writing one small file per poll."""

import json

from tests.executions import recorded
from tests.rows import values
from viewtide import schemas
from viewtide.plans.landing import parse_landing
from viewtide.plans.refresh import RawFiles, RefreshPipeline
from viewtide.sources.store import HISTORY
from viewtide.sources.tables import Tables


def test_each_csv_export_is_parsed_once(spark, tmp_path):
    record = {"video_id": "a", "fetch_date": "2024-01-10", "view_count": "7"}
    paths = [tmp_path / "master.csv", tmp_path / "daily.csv"]
    for path, schema in zip(paths, [schemas.LEGACY_MASTER, schemas.LEGACY_DAILY]):
        columns = schema.names[1:]
        path.write_text(
            ",".join(columns)
            + "\n"
            + ",".join(record.get(name, "") for name in columns)
            + "\n"
        )
    pipeline = RefreshPipeline(
        spark,
        None,
        f"{tmp_path}/output",
        RawFiles("unread", "unread", *map(str, paths)),
    )
    with recorded(spark) as recording:
        pipeline.run(["create", "backfill"])
    assert values(pipeline.store.scan_table(HISTORY), "video_id", "view_count") == [
        ("a", 7)
    ]
    assert "".join(recording.plans).count("from_csv(") == 2


def test_overlapping_batches_of_sparse_poll_ids_write_few_files_without_duplicates(
    spark, make_tables, tmp_path
):
    output = Tables(spark, str(tmp_path))
    poll_ids = [i * 3_600_000 for i in range(100)]
    for batch in (poll_ids[::2], poll_ids, poll_ids[33:35]):
        payloads = (
            json.dumps({"poll_id": poll_id, "fetched_at": "2024-05-01", "items": []})
            for poll_id in batch
        )
        lines = [
            {"line_id": n, "feed": "charts", "raw_line": payload}
            for n, payload in enumerate(payloads)
        ]
        report = parse_landing(
            make_tables(landing_lines=lines).read("landing_lines"), output
        )
        assert values(report, "poll_id") == batch
    assert values(output.read("chart_responses"), "poll_id") == poll_ids
    assert len(output.read("chart_responses").inputFiles()) <= 16
