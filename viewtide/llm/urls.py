"""URL filtering with a host and path allow/block list, falling back to rules mined from labelled URLs.

Both kinds of rule are matched with equi-joins on keys derived from the URL, which avoids a cross join
between rules and URLs. Each distinct URL is classified once. No Python runs on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from viewtide.llm.columns import ascii_lower, get_struct_fields
from viewtide.llm.url_rules import ALLOW, BLOCK, MiningConfig, match_rules, mine_rules
from viewtide.operators.rows import union_all
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage, stage_with_metrics

VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens of the host, path and query, such as ``host:example`` and ``path:en``."""

    def tokenise_part(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            ascii_lower(_extract_url_part(url, group)), lit(_TOKEN_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenise_part("host", 1),
            tokenise_part("path", 2),
            tokenise_part("query", 3),
        )
    )


def learn_url_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules from rows with a ``url`` and an ``is_bad`` label, ignoring rows where either is null.

    URLs are deduplicated, and a URL is labelled bad if at least half of its rows are.
    """
    is_bad = avg(col("is_bad").cast("boolean").cast("int")) >= 0.5
    by_url = labelled.select("url", "is_bad").dropna().groupBy("url")
    examples = by_url.agg(when(is_bad, BLOCK).otherwise(ALLOW).alias("verdict"))
    return mine_rules(examples.withColumn("tokens", url_tokens(col("url"))), config)


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's full ``url`` and add the ``VERDICT_COLUMNS``, replacing existing columns of those names.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns. A listed rule matches its host and all subdomains
    when its path is a prefix of the URL's path, and ``rule`` holds the longest match. If none matches, the verdict
    comes from the most confident match in ``mined_rules``, and otherwise defaults to 'allow'. The best mined match is
    always reported in ``mined_rule`` and ``confidence``. Ties go to 'block', then to the higher support, then to the
    rule that sorts last.

    A null URL has an empty host and path. Listed rules with a null host or verdict are ignored, and a null path
    matches all paths. The output has exactly one row per input row, including duplicates.
    """
    input_df = pages.drop(*VERDICT_COLUMNS)
    rows = input_df.select(
        struct("*").alias("row"), coalesce("url", lit("")).alias("url")
    )
    urls = stage(rows.select("url").distinct())
    url = col("url")
    is_block = col("verdict") == BLOCK

    listed_priority = struct(length("rule"), is_block, "rule", "verdict").alias(
        "listed"
    )
    mined_priority = struct(
        "confidence", is_block, "support", "antecedent", "verdict"
    ).alias("mined")
    matches = [
        _match_listed_rules(urls, listed_rules).select("url", listed_priority),
        match_rules(urls.withColumn("tokens", url_tokens(url)), mined_rules).select(
            "url", mined_priority
        ),
    ]
    best_matches = stage(
        union_all(matches)
        .groupBy("url")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    return join_dimension(rows, best_matches, ["url"], "left").select(
        *get_struct_fields("row", input_df.columns),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        col("mined.antecedent").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each ``url`` to every matching listed ``rule`` and its ``verdict``.

    Each URL is first joined to the distinct path lengths listed for its domains, and only prefixes of those
    lengths become join keys. Even a host with a million listed paths therefore needs only a few keys per URL.
    """
    path_prefix = coalesce("path", lit("")).alias("prefix")
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower("host").alias("domain"), path_prefix, "verdict"
    )
    rules, maxima = stage_with_metrics(
        rules.distinct(), labels=F.max(size(split("domain", r"\.")))
    )
    prefix_lengths = stage(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )

    depth, labels = col("depth"), col("labels")
    domains = (
        urls.withColumn("labels", split(url_host(col("url")), r"\."))
        .withColumn(
            "depth",
            explode(sequence(lit(1), least(size(labels), lit(maxima["labels"] or 1)))),
        )
        .select("url", array_join(F.slice(labels, -depth, depth), ".").alias("domain"))
    )
    with_lengths = join_dimension(domains, prefix_lengths, ["domain"]).select(
        "url", "domain", explode("lengths").alias("length")
    )
    prefixes = with_lengths.withColumn("prefix", left(url_path(col("url")), "length"))
    return join_dimension(prefixes, rules, ["domain", "prefix"]).withColumn(
        "rule", concat("domain", "prefix")
    )
