"""Tests that approximate and iterative algorithms match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, floor, format_string

from tests.comparison import run_sql
from tests.rows import values
from viewtide.analytics import estimates, queries
from viewtide.statements import expand_includes


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expand_includes(sql), data_dir).to_pandas()


def assert_within_rank_error(
    population, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (population < estimate).sum() <= (quantile + rank_error) * len(
        population
    ) + 1
    assert (population <= estimate).sum() >= (quantile - rank_error) * len(
        population
    ) - 1


def assert_approx_bucket_edges(result_df, population: np.ndarray) -> None:
    assert values(result_df, "percent", "row_count") == [
        (percent, len(population)) for percent in (50, 75, 90)
    ]
    for percent, edge in values(result_df, "percent", "edge"):
        assert edge in population
        assert_within_rank_error(population, edge, percent / 100, 0.001)


def test_approx_label_thresholds(spark, data_dir):
    peaks_pdf = run_exact_query("{{rated_videos}}", data_dir)
    population = np.repeat(peaks_pdf.peak_view_count.values, peaks_pdf.snapshot_count)
    assert_approx_bucket_edges(
        queries.approx_label_thresholds(spark, data_dir), population
    )


def test_approx_label_thresholds_when_large_history_is_downsampled(spark):
    rng = np.random.default_rng(1)
    peaks = rng.lognormal(12, 2, 20_000).astype("int64")
    counts = rng.integers(1, 200, 20_000)
    counts[0] = counts.sum() // 2
    peaks_pdf = pd.DataFrame(
        {
            "video_id": range(len(peaks)),
            "peak_view_count": peaks,
            "snapshot_count": counts,
        }
    )
    assert_approx_bucket_edges(
        estimates.estimate_bucket_edges(spark.createDataFrame(peaks_pdf)),
        np.repeat(peaks, counts),
    )


def test_approx_velocity_percentiles(spark, data_dir):
    velocity_pdf = run_exact_query(
        "FROM ({{snapshot_velocity}}) JOIN videos USING (video_id) WHERE view_count IS NOT NULL",
        data_dir,
    )
    age_bands = pd.cut(
        velocity_pdf.days_since_published,
        [-1, 0, 6, 29, np.inf],
        labels=["0", "1-6", "7-29", "30+"],
    )
    groups = velocity_pdf.views_per_day.groupby(
        [velocity_pdf.category_id.fillna("unknown"), age_bands.astype(str)]
    )
    result = values(queries.approx_velocity_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == groups.size().to_dict()
    for category, age_band, _, *percentiles in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert_within_rank_error(
                groups.get_group((category, age_band)), estimate, quantile, 0.005
            )


def test_approx_distinct_charting(spark, data_dir):
    sql = """
        SELECT coalesce(region, 'ALL'), grain, CAST(date_trunc(grain, fetched_at) AS DATE) AS period_start,
               count(*), count(DISTINCT video_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({{chart_entries}}))
        GROUP BY grain, period_start, ROLLUP (region)
    """
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(expand_includes(sql), data_dir).to_pylist()
    )
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert values(queries.approx_distinct_charting(spark, data_dir)) == expected


def assert_approx_tag_counts(result_df, counts: pd.Series) -> None:
    total = counts.sum()
    estimated = dict(values(result_df, "tag", "estimated_count"))
    assert set(values(result_df, "total_uses")) == {total}
    assert (
        set(counts.index[counts >= 0.002 * total])
        <= set(estimated)
        <= set(counts.index[counts >= 0.001 * total])
    )
    assert all(
        abs(estimate - counts[tag]) <= 0.001 * total
        for tag, estimate in estimated.items()
    )


def test_approx_frequent_tags(spark, data_dir):
    assert_approx_tag_counts(
        queries.approx_frequent_tags(spark, data_dir),
        run_exact_query("{{tag_uses}}", data_dir).tag.value_counts(),
    )


def test_approx_frequent_tags_when_sketch_overflows(spark):
    shared_tag_id = floor(exp(col("id") % 1000 / 150))
    videos_df = spark.range(200_000).select(
        format_string("only%d|shared%d", "id", shared_tag_id).alias("tags")
    )
    assert_approx_tag_counts(
        estimates.estimate_frequent_tags(videos_df),
        videos_df.toPandas().tags.str.split("|").explode().value_counts(),
    )


def test_tag_pagerank_matches_exact_solution(spark, data_dir):
    pairs_pdf = run_exact_query("{{tag_pairs}}", data_dir)
    tags = sorted({*pairs_pdf.tag_a, *pairs_pdf.tag_b})
    directed_weights = pairs_pdf.pivot(
        index="tag_a", columns="tag_b", values="both_count"
    ).reindex(index=tags, columns=tags)
    weights = directed_weights.fillna(0).values + directed_weights.fillna(0).values.T
    n = len(tags)
    weighted_degrees = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weighted_degrees, np.full(n, 0.15 / n)
    )
    expected = zip(
        tags,
        (weights > 0).sum(axis=0),
        weighted_degrees,
        (pytest.approx(score, rel=1e-6) for score in scores),
    )
    assert values(queries.tag_centrality(spark, data_dir)) == list(expected)
