"""Queries that run each corpus operator on a full table from a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
)

from viewtide.llm import (
    bpe,
    extraction,
    language,
    likelihood,
    mixing,
    neighbours,
    quality,
    sharding,
    toxicity,
)
from viewtide.llm.collocations import mine_collocations, top_collocations
from viewtide.llm.columns import held_out
from viewtide.llm.filter_audit import audit_filters, get_standard_filters
from viewtide.llm.near_duplicates import group_near_duplicates
from viewtide.llm.recipes import default_recipe
from viewtide.llm.urls import VERDICT_COLUMNS, classify_urls, learn_url_rules, url_path
from viewtide.operators.skew import join_dimension
from viewtide.sources.tables import Tables

N_SHARDS = 8
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
N_COLLOCATIONS = 2000
# Static allowlist and blocklist entries: (host, path, verdict).
LISTED_URLS = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(_select_texts(docs), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(_select_texts(docs), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag the outliers for each language and source."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _select_texts(read_table(spark, data_dir, "documents"))
    encoded = bpe.encode_documents(
        docs, bpe.Tokenizer.load(spark), packed=True, round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts.

    Assignments depend on the whole corpus, so ``grown_shard`` (the assignment after adding a shard) is always null.
    """
    plan = sharding.plan_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the default mixture, with one row for each epoch that uses them."""
    docs = read_table(spark, data_dir, "documents")
    recipe = default_recipe()
    domain = recipe.levels[0].key.alias("domain")
    return mixing.mix_sources(docs, recipe).select(
        "doc_id", domain, "lang", "source", "n_tokens", "epoch"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    articles = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each one whose id is a multiple of 20."""
    index = neighbours.build_index(read_table(spark, data_dir, "embeddings"))
    queries = index.entries.filter(col("vec_id") % QUERY_STRIDE == 0)
    n_candidates = neighbours.estimate_candidates_for_recall(
        index, queries, N_NEIGHBOURS
    )
    return neighbours.search(index, queries, N_NEIGHBOURS, n_candidates)


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's masked pseudo-likelihood under a model fitted on the whole corpus."""
    return likelihood.fit_and_score_likelihood(
        _select_texts(read_table(spark, data_dir, "documents"))
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by ``LISTED_URLS``, falling back to rules mined from the labels.

    Pages join to labels on the document id at the end of the URL path. A page is bad if labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = (
        regexp_extract(url_path(col("url")), r"/(\d+)(?:/|\.html)?\z", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").cast("long"), is_bad
    )
    mined_rules = learn_url_rules(
        join_dimension(pages.select("url", doc_id), labels, ["doc_id"])
    )
    entries = array(*(struct(*map(lit, entry)) for entry in LISTED_URLS))
    static_rules = (
        spark.range(1).select(inline(entries)).toDF("host", "path", "verdict")
    )
    classified = classify_urls(pages, static_rules, mined_rules).select(
        "page_id", *VERDICT_COLUMNS
    )
    return classified.withColumn("mined_rule", array_join("mined_rule", " "))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes from each source, for all 120 filter orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    report = audit_filters(docs, labels, get_standard_filters())
    return report.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words with at least 100 occurrences."""
    return top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), N_COLLOCATIONS
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text")
