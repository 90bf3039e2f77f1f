"""Edge-case tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, format_string

from tests.rows import chart, make_response, snapshot, values, video
from viewtide.analytics import queries, tags
from viewtide.plans.queries import channel_history


def date_in_may(day: int) -> date:
    return date(2024, 5, day)


def test_counter_drops_are_classified_by_recovery(spark, make_tables):
    history = [
        snapshot("a", hour, views)
        for hour, views in enumerate([100, 0, 110, 90, 110, 80, 85, 120, 120, 70])
    ]
    anomalies = queries.counter_anomalies(
        spark, make_tables(video_statistics=history).folder
    )
    assert values(
        anomalies.select(
            F.hour("fetched_at"), "previous_count", F.hour("recovered_at"), "kind"
        )
    ) == [
        (1, 100, 2, "zeroed"),
        (3, 110, 4, "dip"),
        (5, 110, 7, "correction"),
        (9, 120, None, "correction"),
    ]


def test_daily_series_forward_fills_missing_days(spark, make_tables):
    history = [
        snapshot("a", 1, 50),
        snapshot("a", 2, 40),
        snapshot("a", 2, 30),
        snapshot("a", 73, 100),
    ]
    series = queries.daily_view_series(
        spark, make_tables(video_statistics=history).folder
    )
    assert values(series.drop("video_id")) == [
        (date_in_may(1), 40, 2, None),
        (date_in_may(2), 40, 0, 0),
        (date_in_may(3), 40, 0, 0),
        (date_in_may(4), 100, 1, 60),
    ]


def test_prior_channel_performance_does_not_leak_future_data(spark, make_tables):
    videos = [
        video(video_id, channel_id="c", published_at=str(date_in_may(day)))
        for day, video_id in enumerate("abc", start=1)
    ]
    history = [
        snapshot("a", 1, 10),
        snapshot("a", 24, 30),
        snapshot("a", 25, 20),
        snapshot("a", 48, 999),
    ]
    history += [snapshot("b", 5, 777), snapshot("b", 30, 50)]
    performance = queries.channel_track_record(
        spark, make_tables(videos=videos, video_statistics=history).folder
    )
    assert values(performance) == [
        ("a", "c", 0, None, None),
        ("b", "c", 1, 10, 10.0),
        ("c", "c", 2, 50, 40.0),
    ]


def test_coverage_reports_outages_and_stale_videos(spark, make_tables):
    videos = [
        video("seen twice", added_at="2024-05-01"),
        video("never seen", added_at="2024-05-03"),
    ]
    history = [
        snapshot("seen twice", 1, None),
        snapshot("seen twice", 8 * 24, 5),
        snapshot("orphan", 30, 5),
    ]
    coverage = queries.tracking_coverage(
        spark, make_tables(videos=videos, video_statistics=history).folder
    )
    assert values(coverage) == [
        (date_in_may(1), 1, 1, 1.0, 0),
        (date_in_may(2), 1, 0, 0.0, 0),
        *((date_in_may(day), 2, 0, 0.0, 0) for day in range(3, 8)),
        (date_in_may(8), 2, 0, 0.0, 1),
        (date_in_may(9), 2, 1, 0.5, 1),
    ]


def test_chart_runs_and_rank_changes_handle_missing_day(spark, make_tables):
    charts = [
        chart(1, "ab", hours=23.9),
        chart(1, "a", hours=24.1),
        chart(2, "ba", hours=80),
    ]
    folder = make_tables(chart_responses=charts).folder
    assert values(queries.chart_runs(spark, folder).drop("region")) == [
        ("a", 1, date_in_may(1), date_in_may(2), 2, 1, 1),
        ("a", 2, date_in_may(4), date_in_may(4), 1, 2, 1),
        ("b", 1, date_in_may(1), date_in_may(1), 1, 2, 1),
        ("b", 2, date_in_may(4), date_in_may(4), 1, 1, 1),
    ]
    assert values(queries.chart_rank_moves(spark, folder).drop("region")) == [
        (date_in_may(1), "a", 1, None, "debut", None),
        (date_in_may(1), "b", 2, None, "debut", None),
        (date_in_may(2), "a", 1, 1, "steady", 0),
        (date_in_may(2), "b", None, 2, "exit", None),
        (date_in_may(4), "a", 2, 1, "down", -1),
        (date_in_may(4), "b", 1, None, "return", None),
    ]


def test_reverting_to_earlier_values_creates_new_channel_version(spark, make_tables):
    responses = [
        make_response(
            poll_id,
            [{"id": "c", "statistics": {"subscriberCount": count}, "snippet": {}}],
            hours=poll_id,
        )
        for poll_id, count in enumerate("5575")
    ]
    versions = channel_history(spark, make_tables(channel_responses=responses).folder)
    intervals = versions.select(
        "version",
        F.hour("valid_from"),
        F.hour("valid_to"),
        "poll_count",
        "subscriber_change",
    )
    assert values(intervals) == [
        (1, 0, 2, 2, None),
        (2, 2, 3, 1, 2),
        (3, 3, None, 1, -2),
    ]


def test_shared_tag_template_does_not_cause_join_explosion(spark):
    # All videos share tags, giving over a billion candidate pairs. Each video's top matches are in its group of six.
    id_col = col("id")
    tag_template = format_string("a|b|c|d|e|f|group%d|own%d", floor(id_col / 6), id_col)
    videos = spark.range(50_004).select(
        id_col.alias("video_id"), tag_template.alias("tags")
    )
    pair_counts = (
        tags.related_videos(videos)
        .groupBy("shared_tags", expr("video_id div 6 = related_id div 6"))
        .count()
    )
    assert values(pair_counts) == [(7, True, 5 * 50_004)]
