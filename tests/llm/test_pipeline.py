"""Tests for the pipeline stages that turn raw documents into token IDs."""

import json
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)
from tests.rows import values
from viewtide.llm.recipes import LANGUAGE_WEIGHTS, RECIPE_SETTING
from viewtide.sources.scratch import stage


def test_each_stage_takes_effect_on_edge_case_rows(spark):
    english = [(n, prose(n), "en", "web") for n in range(100)]
    german = [(n, prose(n, lang="ee"), "de", "web") for n in range(100, 200)]
    # Two synthetic rows: an all-uppercase document and a near-duplicate.
    injected = [
        (200, prose(200).upper(), "en", "web"),
        (201, f"{prose(0)} kata", "en", "web"),
    ]
    docs = with_conflicting_columns(
        table(spark, english + german + injected + make_edge_case_rows())
    )
    outputs = [docs]
    for _, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], "")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    raw, lang_filtered, quality_filtered, deduplicated, mixed, encoded = (
        Counter(values(output, "doc_id")) for output in outputs
    )
    assert sorted(raw - lang_filtered) == [1001, 1002, 1003, 1004]
    assert sorted(lang_filtered - quality_filtered) == [200]
    assert quality_filtered - deduplicated == {201: 1, 1009: 1}
    assert set(mixed) <= set(deduplicated) and mixed != deduplicated
    assert encoded == mixed and min(values(outputs[-1], "n_tokens")) >= 120


def test_output_token_proportions_match_recipe_weights(
    spark, sample_dir, configure, tmp_path
):
    (tmp_path / "recipe.json").write_text(
        json.dumps({"levels": [{"column": "lang", "weights": LANGUAGE_WEIGHTS}]})
    )
    configure(RECIPE_SETTING, str(tmp_path / "recipe.json"))
    token_counts = Counter(
        dict(
            values(
                corpus_pipeline.run(spark, sample_dir).groupBy("lang").sum("n_tokens")
            )
        )
    )
    assert {
        lang: n / token_counts.total() for lang, n in token_counts.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
