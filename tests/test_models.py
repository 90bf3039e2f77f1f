"""Tests for model quality on held-out videos, label leakage and predictions on edge-case input."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from tests.comparison import assert_matches_sql
from tests.executions import recorded
from tests.rows import snapshot, values, video
from viewtide.functions.metrics import BUCKETS
from viewtide.models import (
    explanation,
    generation,
    growth,
    outcomes,
    queries,
    text,
    topics,
)
from viewtide.models.training import is_held_out
from viewtide.sources.scratch import stage
from viewtide.sources.tables import Tables
from viewtide.statements import expand_includes


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Tables:
    return Tables(spark, sample_dir)


@pytest.fixture(scope="module")
def examples(sample):
    return stage(outcomes.build_outcome_examples(sample.videos, sample.snapshots))


def split(predictions_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = predictions_df.toPandas()
    assert pdf.held_out.sum() >= 150
    return pdf[~pdf.held_out], pdf[pdf.held_out]


def read_quality_report(model_dir: Path) -> list[dict]:
    return json.loads((model_dir / "quality.json").read_text())


def test_trend_model(examples, tmp_path):
    _, holdout = split(outcomes.TrendModel(str(tmp_path)).train(examples))
    positive_scores, negative_scores = (
        holdout.probability[holdout.will_trend == label].values for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.70
    assert read_quality_report(tmp_path) == [
        {"area_under_roc": pytest.approx(auc, abs=0.001)}
    ]


def test_contributions_sum_to_prediction_and_correlate_with_subscribers(
    examples, tmp_path
):
    model = outcomes.TrendModel(str(tmp_path))
    probabilities = dict(values(model.train(examples), "video_id", "probability"))
    explanations = explanation.explain_trend_scores(model, examples).toPandas()
    contributions = explanations.pivot(
        index="video_id", columns="input_column", values="contribution"
    )
    (base_probability,) = set(explanations.base_probability)
    assert contributions.shape[1] == 30 and not contributions.description.any()
    assert (
        base_probability + contributions.sum(axis=1, skipna=False)
    ).to_dict() == pytest.approx(probabilities, abs=1e-7)
    assert (
        "subscriber_count"
        in list(json.loads((tmp_path / "importance.json").read_text()))[:3]
    )
    subscribers = pd.Series(
        dict(
            values(
                examples.where("subscriber_count > 0"), "video_id", "subscriber_count"
            )
        )
    )
    assert (
        subscribers.rank().corr(
            contributions.subscriber_count[subscribers.index].rank()
        )
        >= 0.5
    )


def test_bucket_model(examples, tmp_path):
    _, holdout = split(outcomes.BucketModel(str(tmp_path)).train(examples))
    is_correct = holdout.predicted_bucket == holdout.performance_bucket
    assert is_correct.groupby(holdout.performance_bucket).mean().mean() >= 0.32
    assert sum(cell["count"] for cell in read_quality_report(tmp_path)) == len(holdout)


def test_days_to_peak_model(examples, tmp_path):
    train, holdout = split(outcomes.DaysToPeakModel(str(tmp_path)).train(examples))
    predictions = (holdout.predicted_days, train.days_to_peak.median())
    error, baseline_error = (
        (np.log1p(predicted) - np.log1p(holdout.days_to_peak)).abs().mean()
        for predicted in predictions
    )
    assert error <= 0.93 * baseline_error
    assert read_quality_report(tmp_path) == [
        pytest.approx({"mean_log_error": error, "baseline_error": baseline_error})
    ]


def test_week_views_model(sample, tmp_path):
    model = growth.WeekViewsModel(str(tmp_path))
    examples = stage(growth.build_forecast_examples(sample.videos, sample.snapshots))
    train, holdout = split(model.train(examples))
    predictions = (
        holdout.predicted_views,
        holdout.views_48h * np.exp(np.log(train.views_168h / train.views_48h).mean()),
    )
    error, baseline_error = (
        np.sqrt((np.log(predicted / holdout.views_168h) ** 2).mean())
        for predicted in predictions
    )
    assert error <= 0.9 * baseline_error
    assert read_quality_report(tmp_path) == [
        pytest.approx({"rms_log_error": error, "baseline_error": baseline_error})
    ]

    assert examples.where("greatest(hours_first, hours_48h) > 48").isEmpty()
    unlabelled_predictions_df = model.predict(examples.drop("views_168h", "log_growth"))
    assert values(unlabelled_predictions_df, "predicted_views") == sorted(
        [*train.predicted_views, *holdout.predicted_views]
    )


def test_category_model(sample, tmp_path):
    train, holdout = split(text.CategoryModel(str(tmp_path)).train(sample.videos))
    accuracy = (holdout.predicted_category == holdout.category_id)[
        holdout.category_id.notna()
    ].mean()
    assert accuracy >= 0.5
    assert set(holdout.predicted_category) <= set(train.category_id.dropna())
    assert read_quality_report(tmp_path) == [{"accuracy": pytest.approx(accuracy)}]


def test_held_out_labels_do_not_leak_into_training(examples, tmp_path):
    corrupted_df = examples.withColumns(
        {
            name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
            for name in ("will_trend", "log_peak")
        }
    )
    original_scores, corrupted_scores = (
        dict(
            values(
                outcomes.TrendModel(str(tmp_path / name)).train(df),
                "video_id",
                "probability",
            )
        )
        for name, df in {"honest": examples, "cheated": corrupted_df}.items()
    )
    assert corrupted_scores == pytest.approx(original_scores, abs=1e-3)


PREDICTION_CHECKS = {
    "train_will_trend": "probability BETWEEN 0 AND 1",
    "train_performance_bucket": f"predicted_bucket IN {BUCKETS}",
    "train_days_to_peak": "predicted_days BETWEEN 0 AND 1e300",
    "forecast_week_views": "predicted_views BETWEEN 1e-300 AND 1e300",
    "predict_category": "predicted_category IS NOT NULL",
    "growth_shape_clusters": "cluster_id BETWEEN 0 AND 3",
}


@pytest.mark.parametrize("name", PREDICTION_CHECKS)
def test_predictions_are_valid_for_edge_cases_and_single_example(
    spark, awkward_dir, make_tables, name
):
    history = [snapshot("a", hours, 100 + hours) for hours in (1, 100, 400)]
    single_video_tables = make_tables(
        videos=[video("a", category_id="1")], video_statistics=history
    )
    for data_dir in (awkward_dir, single_video_tables.folder):
        assert set(
            values(
                getattr(queries, name)(spark, data_dir).selectExpr(
                    PREDICTION_CHECKS[name]
                )
            )
        ) == {True}


def test_growth_shapes_match_reference_sql(spark, awkward_dir):
    def max_views_sql(days: int) -> str:
        return f"coalesce(max(view_count) FILTER (days_since_published < {days}), 0)"

    shares = ", ".join(
        f"{max_views_sql(days)} / {max_views_sql(14)} AS share_{days}"
        for days in (1, 2, 4, 7, 10)
    )
    sql = f"""SELECT video_id, {shares} FROM ({expand_includes("{{snapshot_velocity}}")})
              GROUP BY video_id HAVING {max_views_sql(14)} > 0 AND max(days_since_published) >= 14"""
    assert_matches_sql(
        queries.growth_shape_clusters(spark, awkward_dir).drop("cluster_id"),
        sql,
        awkward_dir,
    )


def test_shape_clusters_are_compact_and_ordered(spark, sample_dir):
    clusters = queries.growth_shape_clusters(spark, sample_dir).toPandas()
    shapes = clusters.filter(like="share_")
    centroids = shapes.groupby(clusters.cluster_id).mean()
    distances = ((shapes.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.share_2.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.98
    assert (
        distances[clusters.index, clusters.cluster_id].sum()
        <= 0.3 * ((shapes - shapes.mean()) ** 2).values.sum()
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = np.random.default_rng(2)
    vocabularies = [[f"{prefix}{n}" for n in range(12)] for prefix in ("goal", "song")]
    records = [
        " ".join(rng.choice(vocabularies[n % 2], 6, replace=False)) for n in range(200)
    ] + [" "]
    corpus_df = spark.createDataFrame(
        pd.DataFrame({"video_id": range(201), "record": records})
    )
    result = text.corpus_topics(corpus_df, topics=2).toPandas()

    doc_topics = result.pivot(
        index="video_id", columns="topic_id", values="weight"
    ).values
    assert doc_topics.sum(axis=1) == pytest.approx(1)
    assert (
        len(
            set(doc_topics[:200:2].argmax(axis=1))
            | set(1 - doc_topics[1:200:2].argmax(axis=1))
        )
        == 1
    )
    assert list(doc_topics[200]) == [0.5, 0.5]
    assert all(
        len({term[:4] for term in terms.split()}) == 1
        for terms in set(result.topic_terms)
    )


def test_topic_model_handles_rare_words_and_hash_collisions(spark):
    records = [
        f"{topic_words} only{n}"
        for n, topic_words in enumerate(["goal team", "song band"] * 30)
    ] + ["solitary"]
    corpus_df = spark.createDataFrame(
        pd.DataFrame({"video_id": range(61), "record": records})
    )
    result = text.corpus_topics(corpus_df, topics=2, n_buckets=16, passes=5).toPandas()
    assert len(result) == 122 and not (result.weight == 0.5).any()
    assert set(" ".join(result.topic_terms).split()) <= set(" ".join(records).split())


def test_topic_model_uses_arrow_batches_and_infers_distributions_once(spark):
    corpus_df = spark.createDataFrame(
        pd.DataFrame({"video_id": range(60), "record": ["goal team", "song band"] * 30})
    )
    with recorded(spark) as run:
        assert len(text.corpus_topics(corpus_df, topics=2, passes=3).collect()) == 120
    assert (
        sum("MapInArrow" in plan and "InMemoryTableScan" in plan for plan in run.plans)
        == 3
    )
    assert "".join(run.plans).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("n_documents", "batch_rows"), [(2, 10_000), (300, 10_000), (300, 2)]
)
def test_topics_and_distributions_match_spark_ml_lda(
    spark, configure, n_documents, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = np.random.default_rng(3)
    documents = [
        np.unique(n % 4 * 20 + rng.integers(0, 30, n % 13)).tolist()
        for n in range(n_documents)
    ]
    rows = [
        (words, Vectors.sparse(90, words, [1.0] * len(words))) for words in documents
    ]
    documents_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), ["words", "features"]
    )
    model = LDA(
        k=4,
        maxIter=10,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.01,
        docConcentration=[0.5],
        optimizeDocConcentration=False,
        topicConcentration=0.5,
        seed=7,
    ).fit(documents_df)

    weights = topics.fit_topics(documents_df, n_words=90, n_topics=4, passes=10, seed=7)

    assert weights == pytest.approx(model.topicsMatrix().toArray(), rel=1e-9)
    distributions = model.transform(
        topics.with_topic_mix(documents_df, weights)
    ).collect()
    assert len(distributions) == n_documents
    for row in distributions:
        assert row.mix == pytest.approx(
            list(row.topicDistribution) if row.words else [0.25] * 4, rel=1e-9
        )


def test_long_document_does_not_inflate_padding_of_other_blocks():
    documents = [[1]] * 3000 + [list(range(5000)), []]
    blocks = list(
        topics._iter_padded_blocks(pa.array(documents), n_ids=5001, n_topics=12)
    )
    unpadded = {
        row: words[words < 5000].tolist()
        for rows, ids in blocks
        for row, words in zip(rows, ids, strict=True)
    }
    assert unpadded == dict(enumerate(documents))
    assert sum(ids.size for _, ids in blocks) < 50_000


def test_long_suggestions_are_not_truncated(make_tables, tmp_path):
    title = " ".join(f"word{n}" for n in range(15))
    corpus_df = make_tables(videos=[video("a", title=title, tags="one")]).videos
    chain = generation.write_markov_chain(corpus_df, str(tmp_path / "chain"))
    assert values(generation.suggest_texts(chain, corpus_df)) == [
        ("a", None, title, "one")
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_generation_does_not_reshuffle_markov_chain_per_word(
    spark, make_tables, tmp_path
):
    title = " ".join(f"word{n}" for n in range(20))
    corpus_df = make_tables(
        videos=[video(f"v{n}", title=title, tags="one") for n in range(300)]
    ).videos
    chain = generation.write_markov_chain(corpus_df, str(tmp_path / "chain"))
    with recorded(spark) as run:
        suggestions_df = generation.suggest_texts(chain, corpus_df)
    assert (
        values(suggestions_df, "suggested_title", "suggested_tags")
        == [(title, "one")] * 300
    )
    assert any("InMemoryTableScan" in plan for plan in run.plans)
    assert not run.shuffles_rows_of("next_total", scan="InMemoryTableScan")


def test_suggestions_follow_per_category_transition_probabilities(
    make_tables, tmp_path
):
    titles = ["Red fox"] * 60 + ["red HEN runs!"] * 20
    corpus = [
        video(f"v{n}", category_id="1", title=title, tags="pets")
        for n, title in enumerate(titles)
    ]
    corpus += [
        video("other", category_id="2", title="Blue", tags="sky|sea"),
        video("blank", category_id="2"),
    ]
    chain = generation.write_markov_chain(
        make_tables(videos=corpus).videos, str(tmp_path / "chain")
    )
    new_videos = [video(f"n{n}", category_id="1") for n in range(1000)] + [
        video("x", category_id="2"),
        video("y"),
    ]

    suggestions = (
        generation.suggest_texts(chain, make_tables(videos=new_videos).videos)
        .toPandas()
        .set_index("video_id")
    )

    frequencies = (
        suggestions.suggested_title[suggestions.category_id == "1"]
        .value_counts(normalize=True)
        .to_dict()
    )
    assert frequencies == pytest.approx(
        {"red fox": 0.75, "red hen runs": 0.25}, abs=0.05
    )
    assert list(suggestions.loc["x"]) == ["2", "blue", "sky sea"]
    assert suggestions.suggested_tags["y"] == "pets"
