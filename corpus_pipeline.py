"""Pipeline that turns raw documents into the token ids of a training mixture.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--recipe FILE]

Each stage is written as Parquet under the session's checkpoint directory and read back by the next,
so losing an executor only reruns that executor's tasks. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output. Texts are never split
or truncated: each is processed by a single task, so task memory scales with the longest text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from viewtide.llm.bpe import Tokenizer, encode_documents
from viewtide.llm.columns import held_out
from viewtide.llm.language import fit_language_model, filter_by_language_score
from viewtide.llm.mixing import mix_sources
from viewtide.llm.near_duplicates import drop_near_duplicates
from viewtide.llm.quality import filter_by_quality
from viewtide.llm.queries import read_table
from viewtide.llm.recipes import RECIPE_SETTING, get_session_recipe
from viewtide.llm.token_estimates import estimate_token_count
from viewtide.session import build_session
from viewtide.sources.scratch import stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no confident language prediction.

    Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs.filter(~held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, as well as outliers within each language and source.

    Duplicate rows each count towards the statistics and are kept or dropped together.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the session's recipe, measured in the encoding tokenizer's tokens.

    A null language or source forms its own group. Duplicate rows are sampled together.
    """
    token_count = estimate_token_count("text", Tokenizer.load(spark).ranks)
    return mix_sources(docs, get_session_recipe(spark), token_count, annotate=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, keeping all rows. Null or empty text has no tokens."""
    return encode_documents(docs, Tokenizer.load(spark)).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("source_mixing", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mixture."
    )
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--recipe",
        help="a JSON file with the target weights, in place of the default ones",
    )
    arguments = parser.parse_args()
    settings = {RECIPE_SETTING: arguments.recipe} if arguments.recipe else {}
    run(build_session(settings=settings), arguments.input).write.parquet(
        arguments.output
    )
