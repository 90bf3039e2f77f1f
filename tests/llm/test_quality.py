"""Tests for quality rules and the underlying robust covariance estimates. The low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.comparison import assert_same_table
from tests.llm.corpora import make_edge_case_rows, run_sql_on_documents, prose, table
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.outliers import fit_robust_covariance
from viewtide.llm.quality import assess_quality, filter_by_quality
from viewtide.statements import load_statement


def test_statistics_match_sql_and_filter_decisions_match_labels(spark, sample_dir):
    edge_cases = [
        "a a a a",
        "a b c x a b c",
        "a b a b",
        "x\n\nx\n \n \nx ",
        "a\xa0b\x0bc\x1cd 😀 <|>",
        None,
        "A b c a b c",
    ]
    docs = queries.read_table(spark, sample_dir, "documents").drop("n_chars")
    docs = docs.union(
        table(spark, [(-n, text) for n, text in enumerate(edge_cases, 1)])
    )
    assessed_df = assess_quality(docs)
    expected = run_sql_on_documents(load_statement("text_statistics"), docs)
    assert_same_table(assessed_df.select(*expected.column_names).toArrow(), expected)
    assert values(
        assessed_df.filter("doc_id BETWEEN -3 AND -1"), "doc_id", "n_repeat_words"
    ) == [(-3, 0), (-2, 6), (-1, 4)]

    labelled_df = assessed_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    """With this many distinct n-grams, about ten pairs collide on their 32-bit hash."""
    text = " ".join(f"w{n}" for n in [*range(300_000), 7, 8, 9, 10])
    assert values(
        assess_quality(table(spark, [(1, text)])), "n_words", "n_repeat_words"
    ) == [(300_004, 8)]


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[2.0, 1.2, 0.0], [1.2, 1.0, 0.1], [0.0, 0.1, 0.5]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    contaminated = np.vstack([inliers, rng.normal([6, -3, 3], 0.3, (1500, 3))])
    rows = [
        (group, point)
        for group, points in enumerate([inliers, contaminated, [[5.0] * 3]])
        for point in points
    ]
    points_df = table(spark, rows, "group int, point array<double>")
    fits = {
        fit.group: fit for fit in fit_robust_covariance(points_df, [0.01] * 3).collect()
    }
    assert np.linalg.inv(np.reshape(fits[0].precision, (3, 3))) == pytest.approx(
        covariance, abs=0.2
    )
    assert fits[1].centre == pytest.approx([1, 2, 3], abs=0.1)
    assert np.reshape(fits[2].precision, (3, 3)) == pytest.approx(
        1e4 * np.eye(3), abs=1e-3
    )


def _reference_robust_distances(
    points: np.ndarray, support_fraction: float
) -> np.ndarray:
    """Return squared Mahalanobis distances under a minimum covariance determinant (MCD) fit with random restarts."""

    def squared_mahalanobis(subset: np.ndarray) -> np.ndarray:
        offsets = points - subset.mean(axis=0)
        return np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(np.cov(subset.T, bias=True)), offsets
        )

    subsets = [
        np.random.default_rng(seed).permutation(points)[:5] for seed in range(40)
    ]
    for _ in range(30):
        subsets = [
            points[
                np.argsort(squared_mahalanobis(subset))[
                    : round(support_fraction * len(points))
                ]
            ]
            for subset in subsets
        ]
    return squared_mahalanobis(
        min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    )


def test_mahalanobis_distances_match_reference_mcd(spark):
    rng = np.random.default_rng(2)
    inliers = rng.multivariate_normal([0, 1], [[2, 1], [1, 1]], 1000)
    points = np.vstack([inliers, rng.normal([5, -4], 1, (200, 2))])
    points_df = table(
        spark, [(0, point) for point in points], "group int, point array<double>"
    )
    fit = fit_robust_covariance(points_df, [1e-6] * 2, settled=1e-4).first()
    offsets = points - fit.centre
    distances = np.einsum(
        "ij,jk,ik->i", offsets, np.reshape(fit.precision, (2, 2)), offsets
    )
    # Variance of the central 75% of a bivariate normal distribution, as a fraction of the full variance.
    consistency_factor = (0.75 + 0.25 * np.log(0.25)) / 0.75
    assert np.sqrt(distances) == pytest.approx(
        np.sqrt(consistency_factor * _reference_robust_distances(points, 0.75)),
        0.03,
        0.03,
    )


@pytest.mark.parametrize("n_texts", [12, 49, 50])
def test_rejects_low_quality_text_regardless_of_corpus_size(spark, n_texts):
    docs = table(
        spark,
        [(n, prose(n) if n else prose(n).upper(), "aa", "web") for n in range(n_texts)],
    )
    assert values(filter_by_quality(docs), "doc_id") == list(range(1, n_texts))


def test_uses_per_source_baseline_with_fallback_for_small_sources(
    spark, without_broadcasts
):
    regular_rows = [(n, prose(n), "aa", "web") for n in range(300)]
    uppercase_rows = [(n, prose(n).upper(), "aa", "telegrams") for n in range(300, 360)]
    outlier_rows = [
        (400, prose(1).upper(), "aa", "web"),
        (401, prose(2), "aa", "telegrams"),
    ]
    outlier_rows += [(402, prose(3).upper(), "aa", "x")]
    filtered_df = filter_by_quality(
        table(
            spark,
            [*regular_rows, *uppercase_rows, (360, prose(4), "aa", "x"), *outlier_rows],
        )
    )
    assert values(filtered_df, "doc_id") == list(range(361))


def test_edge_case_rows(odd_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert values(filtered_df, "doc_id") == [
        1005,
        1006,
        1008,
        1009,
        1009,
        1010,
        1010,
        None,
    ]
    assert assess_quality(odd_docs).count() == len(make_edge_case_rows())


def test_empty_table(no_docs):
    assert assess_quality(no_docs).collect() == []
