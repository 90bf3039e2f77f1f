"""Text models over titles and tags: a category classifier and a topic model."""

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pmod,
    posexplode_outer,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
)

from viewtide.functions.text import words
from viewtide.models.inputs import CorpusWords
from viewtide.models.topics import fit_topics, with_topic_mix
from viewtide.models.training import SupervisedModel
from viewtide.operators.skew import repartition_if_small
from viewtide.schemas import DOUBLE, INT, TEXT, make_struct
from viewtide.sources.scratch import stage
from viewtide.sources.tables import empty_table


class CategoryModel(SupervisedModel):
    """Predict a video's category from its title and tags as ``predicted_category``, evaluated by accuracy."""

    LABEL = "category_id"
    OUTPUTS = (LABEL, "predicted_category")
    UNTRAINED = "'unknown' AS predicted_category"

    def stages(self, train_df: DataFrame) -> list:
        label_indexer = StringIndexer(
            inputCol=self.LABEL, outputCol="label", handleInvalid="keep"
        ).fit(train_df)
        return [
            CorpusWords(),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True
            ),
            label_indexer,
            NaiveBayes(smoothing=0.02),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labelsArray[0],
            ),
        ]

    def quality(self, predictions: DataFrame) -> DataFrame:
        is_correct = col("predicted_category") == col(self.LABEL)
        return predictions.filter("held_out").agg(
            avg(is_correct.cast("int")).alias("accuracy")
        )


def corpus_topics(
    corpus: DataFrame,
    topics: int = 12,
    n_buckets: int = 1 << 16,
    passes: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Compute each video's topic distribution with latent Dirichlet allocation, as one row per video and topic.

    ``topic_terms`` holds the topic's ten most distinctive words, and a video's ``weight`` values sum to 1.
    Rare words are not filtered out. Words are hashed into ``n_buckets``, which bounds the model's size.
    """
    documents = stage(corpus.select("video_id", words("record").alias("words")))
    hashed = documents.select(
        "video_id",
        transform("words", lambda word: _hash_to_bucket(word, n_buckets)).alias(
            "words"
        ),
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=n_buckets, binary=True
    ).fit(hashed)
    vocabulary = vectorizer.vocabulary
    if not vocabulary:
        return empty_table(
            corpus.sparkSession,
            make_struct(video_id=TEXT, topic_id=INT, topic_terms=TEXT, weight=DOUBLE),
        )

    vectorized = repartition_if_small(
        vectorizer.transform(hashed).drop("words"), "video_id"
    )
    indexed = vectorized.select(
        "video_id", unwrap_udt("features")["indices"].alias("words")
    )
    weights = fit_topics(indexed, len(vocabulary), topics, passes, seed)

    terms = _format_topic_terms(
        _select_distinctive_buckets(weights, vocabulary), documents, n_buckets
    )
    # The mix array is never empty. An inner explode would add a non-empty filter that runs the inference UDF again.
    return (
        with_topic_mix(indexed, weights)
        .select("video_id", posexplode_outer("mix").alias("topic_id", "weight"))
        .select(
            "video_id",
            "topic_id",
            lit(terms)[col("topic_id")].alias("topic_terms"),
            "weight",
        )
    )


def _hash_to_bucket(word: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(word), lit(n_buckets)).cast("string")


def _select_distinctive_buckets(
    weights: np.ndarray, vocabulary: list[str]
) -> list[list[str]]:
    """Return, for each topic (column of ``weights``), the top ten buckets that are likely in it and rare in others."""
    word_probs = weights / weights.sum(axis=0)
    salience = word_probs * np.log(word_probs / word_probs.mean(axis=1, keepdims=True))
    return [
        [vocabulary[index] for index in np.argsort(-column)[:10]]
        for column in salience.T
    ]


def _format_topic_terms(
    buckets_by_topic: list[list[str]], documents: DataFrame, n_buckets: int
) -> list[str]:
    """Format each topic's buckets as a string, representing each bucket by its most frequent word."""
    tokens = documents.select(explode("words").alias("word")).withColumn(
        "bucket", _hash_to_bucket(col("word"), n_buckets)
    )
    word_counts = (
        tokens.filter(col("bucket").isin(*set().union(*buckets_by_topic)))
        .groupBy("bucket", "word")
        .count()
    )
    word_by_bucket = dict(
        word_counts.groupBy("bucket")
        .agg(F.max(struct("count", "word"))["word"])
        .collect()
    )
    return [
        " ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in buckets_by_topic
    ]
