"""Tests for column expressions against hand-computed values."""

import string
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from viewtide.functions import extremes, metrics, numbers, text, times

EXTREME_COUNTS = [-(2**63), -1, 0, 1, 2**63 - 2, 2**63 - 1]
EXTREME_MICROS = [-62_135_596_800_000_000, -1, 0, 1, 253_402_300_799_999_999]


def apply_column_function(spark, func, inputs) -> list:
    """Apply a single-column function to each input and return the results as a list."""
    df = spark.createDataFrame(pa.table({"x": list(inputs)}))
    return df.select(func(col("x"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, func, expected: dict) -> None:
    assert dict(zip(expected, apply_column_function(spark, func, expected))) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_utc_is_strict_and_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid = {
        "2024-01-01": datetime(2024, 1, 1, tzinfo=UTC),
        "2024-01-01 10:00:00+05:30": datetime(2024, 1, 1, 4, 30, tzinfo=UTC),
        "2024-01-01T10:00:00-18:00": datetime(2024, 1, 2, 4, tzinfo=UTC),
        "2024-02-29T10:00:00.5Z": datetime(2024, 2, 29, 10, 0, 0, 500_000, tzinfo=UTC),
        "2024-03-10T02:30:00.123456": datetime(
            2024, 3, 10, 2, 30, 0, 123_456, tzinfo=UTC
        ),
    }
    invalid = [
        None,
        "",
        "2024",
        "10:00:00",
        "2023-02-29",
        "2024-01-01\n",
        "2024-01-01Z",
        "2024-01-01T10:00:00+18:01",
    ]
    assert_function_outputs(spark, times.parse_utc, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20))
def test_ingest_timestamp_round_trips(spark, timestamps):
    iso_strings = [
        timestamp.isoformat(timespec="microseconds") for timestamp in timestamps
    ]
    assert (
        apply_column_function(
            spark,
            lambda x: times.format_ingest_timestamp(times.parse_utc(x)),
            iso_strings,
        )
        == iso_strings
    )


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        "2024-04-21T23:59:59.999999": date(2024, 4, 15),
        "2024-04-21T21:00:00-03:00": date(2024, 4, 22),
    }
    assert_function_outputs(
        spark, lambda x: times.week_start(times.utc_day(times.parse_utc(x))), expected
    )


def test_ages_count_24_hour_periods_not_calendar_days(spark):
    start = times.parse_utc(lit("2024-01-01T23:00:00"))
    timestamps = [
        "2024-01-01T22:00:00",
        "2024-01-02T22:59:59.999999",
        "2024-01-02T23:00:00",
        None,
    ]
    video_ages = apply_column_function(
        spark,
        lambda x: metrics.days_since_published(times.parse_utc(x), start),
        timestamps,
    )
    channel_ages = apply_column_function(
        spark, lambda x: metrics.channel_age_days(times.parse_utc(x), start), timestamps
    )
    assert video_ages == [0, 0, 1, None]
    assert channel_ages == [-1, 0, 1, None]


def test_duration_parsing(spark):
    parseable = {
        "PT1H2M3S": 3723,
        "PT1M1M": 120,
        "PT1.5S": 5,
        "253.9": 253,
        "-3.7": -3,
        " 1e3 ": 1000,
    }
    boundary_cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        f"PT{'0' * 30}7S": 7,
        f"PT{2**62}H": 0,
    }
    zero_cases = dict.fromkeys(
        [None, "", "PT", "P1DT2H", "pt5s", "4:13", "nan", "inf", "5d", "1e-999999999"],
        0,
    )
    assert_function_outputs(
        spark, numbers.duration_seconds, parseable | boundary_cases | zero_cases
    )


def test_counter_and_whole_number_parsing(spark):
    assert_function_outputs(
        spark,
        numbers.is_counter,
        {" +12 ": True, "12.0": False, "": False, "1" * 19: False, None: None},
    )
    assert_function_outputs(spark, numbers.counter, {" +12 ": 12, "-1": -1, None: 0})
    assert_function_outputs(
        spark,
        numbers.whole_number,
        {"12.00": 12, " -1 ": -1, "12.7": None, "1,204": None, "12.": None, None: None},
    )


def test_clean_text_and_tag_count(spark):
    expected = {
        None: "",
        "hip hop|K-Pop": "hip hop kpop",
        "Café 東京": "caf ",
        "a\xa0b\u3000c\n": "a\xa0b\u3000c\n",
        "https://example.org/wiki/Pop_music": "httpsexampleorgwikipopmusic",
    }
    assert_function_outputs(spark, text.clean_text, expected)
    assert apply_column_function(
        spark, lambda x: text.tag_count(text.clean_text(x)), expected
    ) == [0, 3, 1, 3, 1]


def test_clean_text_matches_python_for_all_code_points(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    allowed_chars = "".join(
        c
        for c in all_chars.lower()
        if c in f"{string.ascii_lowercase}{string.digits}|" or c.isspace()
    )
    assert apply_column_function(spark, text.clean_text, [all_chars]) == [
        allowed_chars.replace("|", " ")
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20))
def test_clean_text_is_idempotent(spark, texts):
    cleaned = apply_column_function(spark, text.clean_text, texts)
    assert apply_column_function(spark, text.clean_text, cleaned) == cleaned


def test_pipe_delimited_lists(spark):
    assert_function_outputs(
        spark,
        text.tag_set,
        {" Pop|pop ||HIP HOP|東京": ["pop", "hip hop", "東京"], " ": [], None: []},
    )
    assert_function_outputs(
        spark, text.topic_set, {"a/b/Music|Music|c/|Film": ["Music", "Film"], None: []}
    )
    assert apply_column_function(
        spark, text.pipe_join, [["a", None, "", "a"], [], None]
    ) == ["a||a", "", ""]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(EXTREME_COUNTS), st.sampled_from(EXTREME_MICROS)),
        min_size=1,
    )
)
def test_packed_min_max_aggregates_are_exact_at_boundary_values(spark, pairs):
    counts, micros = zip(*pairs)
    df = spark.createDataFrame(pa.table({"n": counts, "micros": micros}))
    timestamp_col = timestamp_micros("micros")
    result_df = df.agg(
        unix_micros(extremes.earliest_time_of_peak("n", timestamp_col)),
        extremes.latest_count("n", timestamp_col),
        extremes.earliest_count("n", timestamp_col),
    )
    assert tuple(result_df.first()) == (
        min(ts for n, ts in pairs if n == max(counts)),
        max(n for n, ts in pairs if ts == max(micros)),
        max(n for n, ts in pairs if ts == min(micros)),
    )


def test_bucket_upper_bounds_and_trend_threshold_are_inclusive(spark):
    peaks = [30, 40, 41, 50, None]
    buckets = apply_column_function(
        spark,
        lambda x: metrics.performance_bucket(x, {50: 30.0, 75: 40.0, 90: 46.0}),
        peaks,
    )
    assert buckets == ["Standard", "Popular", "High-Performing", "Viral", None]
    assert apply_column_function(
        spark, lambda x: metrics.will_trend(x, 40.0), peaks
    ) == [0, 1, 1, 1, 0]


def test_duration_truncates_long_fraction_without_rounding(spark):
    assert (
        spark.range(1)
        .select(numbers.duration_seconds(lit("253." + "9" * 23)))
        .first()[0]
        == 253
    )
