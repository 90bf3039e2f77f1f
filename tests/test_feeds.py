"""Tests for charts, validation, sentiment and landing file parsing. All comments and malformed lines are synthetic."""

import math

import pyarrow as pa

from tests.rows import (
    chart,
    make_comments_response,
    counters,
    make_details_response,
    make_response,
    values,
    video,
)
from viewtide.feeds import queries
from viewtide.feeds.charts import extract_top_chart_entries
from viewtide.feeds.comments import avg_comment_sentiment, comment_sentiment_std
from viewtide.feeds.responses import extract_all_rejects, read_feeds
from viewtide.plans.landing import parse_landing
from viewtide.sources.tables import Tables
from viewtide.sources.text_files import read_landing_lines

LEXICON = [
    {"token": "good", "valence": 2.0, "kind": "word"},
    {"token": "bad", "valence": -2.0, "kind": "word"},
    {"token": "very", "valence": 0.3, "kind": "booster"},
    {"token": "isn't", "valence": 0.0, "kind": "negator"},
]


def test_sentiment_scoring_rules(spark, make_tables):
    raw_scores = {
        "": 0,
        "no opinion!": 0,
        "(good)": 2,
        "GOOD": 2,
        "so GOOD": 2.733,
        "very\u3000bad": -2.3,
        "very ... very much good": 2 + 0.3 * 0.95 + 0.3 * 0.9,
        "isn't very good": 2.3 * -0.74,
        "isn't it all so good": 2,
        "good, BUT bad but bad": 1 - 3 - 3,
        "good!!!!!!": 2 + 4 * 0.292,
        "good bad!": 0,
        "word " * 5000 + "bad": -2,
    }
    response = make_comments_response(1, "a", [(text, 0) for text in raw_scores])
    tables = make_tables(
        comment_responses=[response, response], sentiment_lexicon=LEXICON
    )
    scores = values(
        queries.score_comment_sentiment(spark, tables.folder), "position", "score"
    )
    assert scores == [
        (n, round(s / math.sqrt(s * s + 15), 4))
        for n, s in enumerate(raw_scores.values(), start=1)
    ]


def test_sentiment_aggregates_round_half_to_even(spark):
    groups = [[0.5, -0.5, 0.3], [0.0001, 0.0002], [0.0001, 0.0004], [0.7]]
    rows = [
        {"group": n, "score": score}
        for n, scores in enumerate(groups)
        for score in scores
    ]
    grouped = spark.createDataFrame(pa.Table.from_pylist(rows)).groupBy("group")
    assert values(
        grouped.agg(avg_comment_sentiment("score"), comment_sentiment_std("score"))
    ) == [
        (0, 0.1, 0.432),
        (1, 0.0002, 0.0),
        (2, 0.0002, 0.0002),
        (3, 0.7, 0.0),
    ]


def test_comment_metrics_use_top_20_comments_or_default_to_zero(spark, make_tables):
    responses = [
        make_comments_response(1, "a hole at 21", [("good", 1)] * 20 + [(None, 99)]),
        make_comments_response(1, "a hole at 20", [("good", 1)] * 19 + [(None, 1)]),
        make_comments_response(1, "empty", []),
        make_comments_response(1, "failed", [("good", 1)], error=""),
        make_comments_response(1, "one reply in eight", [("", 1)] + [("", None)] * 7),
    ]
    metrics_df = queries.comment_metrics(
        spark,
        make_tables(comment_responses=responses, sentiment_lexicon=LEXICON).folder,
    )
    assert values(metrics_df.drop("response_id", "poll_id")) == [
        ("a hole at 20", 0, 0.0, 0.0, 0.0),
        ("a hole at 21", 20, 0.4588, 0.0, 1.0),
        ("empty", 0, 0.0, 0.0, 0.0),
        ("failed", 0, 0.0, 0.0, 0.0),
        ("one reply in eight", 8, 0.0, 0.0, 0.12),
    ]


def test_null_video_id_skips_chart_only_within_top_k(make_tables):
    charts = [
        chart(1, ["a", "a", None], "DE"),
        chart(2, ["b", None], "DE"),
        chart(3, "c", "de"),
        chart(4, "d", "US"),
    ]
    entries_df = extract_top_chart_entries(
        make_tables(chart_responses=charts).read("chart_responses"), regions=["DE"], k=2
    )
    assert values(entries_df, "poll_id", "chart_rank", "video_id") == [
        (1, 1, "a"),
        (1, 2, "a"),
    ]


def test_rejects_are_classified_as_fatal_or_non_fatal(make_tables):
    tables = make_tables(
        chart_responses=[chart(1, [None])],
        video_responses=[
            make_details_response(2, "a", error="quota"),
            make_response(3, [None]),
        ],
        channel_responses=[make_response(4, None, error="")],
        counter_responses=[counters(5, {"a": None, "b": "1,204"})],
    )
    assert values(
        extract_all_rejects(read_feeds(tables)),
        "poll_id",
        "position",
        "reason",
        "fatal",
        "evidence",
    ) == [
        (1, 1, "missing_field", False, "{}"),
        (2, 0, "failed", False, "quota"),
        (3, 1, "missing_field", True, None),
        (4, 0, "failed", True, ""),
        (5, 2, "bad_counter", True, '{"id":"b","statistics":{"viewCount":"1,204"}}'),
    ]


def test_fetch_plan_fills_batches_and_requests_details_only_for_new_videos(
    spark, make_tables
):
    tables = make_tables(
        videos=[video(f"old{n}") for n in range(99)],
        chart_responses=[chart(1, ["old1", "a", "b", "a"])],
        video_responses=[make_details_response(1, ["a", "old1"])],
    )
    batch_sizes_df = (
        queries.plan_fetch_requests(spark, tables.folder)
        .groupBy("feed", "request_no")
        .count()
    )
    assert values(batch_sizes_df) == [
        ("channels", 1, 1),
        ("comments", 1, 1),
        ("comments", 2, 1),
        ("counters", 1, 50),
        ("counters", 2, 50),
        ("counters", 3, 1),
        ("videos", 1, 2),
    ]


def test_parse_landing_writes_queryable_tables_and_quarantines_corrupt_lines(
    spark, tmp_path
):
    valid = '{"poll_id": 7, "fetched_at": "2024-05-01", "region": "US", "new": 1, "items": [{"id": "\\u00e9"}]}'
    corrupt = [
        valid[:-1],
        valid + "}",
        valid.replace('"', "'"),
        valid.replace("7", '"7"'),
        "",
    ]
    corrupt += [
        valid.replace("}]", ",}]"),
        valid.replace("[{", "[oops, {"),
        valid.replace("u00", "q"),
    ]
    (tmp_path / "landing/charts").mkdir(parents=True)
    (tmp_path / "landing/charts/1.jsonl").write_text(f"{valid}\n")
    (tmp_path / "landing/charts/2.jsonl").write_text("\n".join([*corrupt, valid]))
    output = Tables(spark, str(tmp_path / "parsed"))

    report_df = parse_landing(
        read_landing_lines(spark, str(tmp_path / "landing")), output
    )

    valid_df = report_df.filter("status = 'ok'")
    assert values(valid_df, "line_id", "item_id", "item_value") == [
        (1, "é", "US"),
        (10, "é", "US"),
    ]
    assert values(
        spark.read.parquet(output.path("corrupt_lines")), "line_id", "raw_line"
    ) == [*enumerate(corrupt, 2)]
    assert values(
        queries.chart_entries(spark, output.folder), "response_id", "video_id"
    ) == [(1, "é")]
