"""Association rules between the tokens of a URL and its verdict (Liu, Hsu and Ma, KDD 1998).

FP-growth generates candidate itemsets that are frequent among the blocked or the allowed URLs. Their support and
confidence are then computed over all labelled URLs, and weak or redundant rules are pruned. Rules are matched to
URLs through an inverted index keyed by each rule's rarest token. No Python runs on executors.

FP-growth enumerates every subset of a frequent itemset regardless of the maximum rule length, so URLs with many
frequent tokens use level-wise Apriori search instead (Agrawal and Srikant, VLDB 1994). An itemset either occurs in
such a URL or gets all its support from the remaining URLs, so the two searches together find every rule.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    forall,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    stack,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import StructType

from viewtide.operators.rows import union_all
from viewtide.operators.skew import join_dimension
from viewtide.session import get_shuffle_partitions
from viewtide.sources.scratch import stage, stage_with_metrics
from viewtide.sources.tables import empty_table

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "token string, antecedent array<string>, verdict string, support long, confidence double"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_rule_tokens`` tokens and a confidence of at least ``min_confidence``. Its support must
    reach both ``min_support``, as a fraction of all labelled URLs, and ``min_urls``, as an absolute count.

    URLs with more than ``max_tree_tokens`` frequent tokens use level-wise search. This does not affect the result.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.8
    max_rule_tokens: int = 3
    max_tree_tokens: int = 12


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from examples with a unique ``url``, its distinct ``tokens`` and a ``verdict``.

    The result follows ``RULES_SCHEMA``. A rule is pruned if removing one token gives a rule that is at least as
    confident. Empty input returns an empty DataFrame.
    """
    examples, metrics = stage_with_metrics(
        examples.select("url", "tokens", "verdict"), n=count("*")
    )
    min_count = max(config.min_urls, math.ceil(config.min_support * metrics["n"]), 1)
    if metrics["n"] < min_count:
        return empty_table(examples.sparkSession, StructType.fromDDL(RULES_SCHEMA))

    url_tokens = examples.select("url", "verdict", explode("tokens").alias("token"))
    frequent_tokens = stage(
        url_tokens.groupBy("token")
        .agg(*_verdict_counts())
        .filter(_has_support(min_count))
    )
    baskets = join_dimension(
        url_tokens, frequent_tokens, ["token"], "left_semi"
    ).groupBy("url", "verdict")
    baskets = baskets.agg(sort_array(collect_list("token")).alias("tokens")).drop("url")
    is_long = size("tokens") > config.max_tree_tokens
    baskets, basket_counts = stage_with_metrics(
        baskets, short=count_if(~is_long), long=count_if(is_long)
    )

    itemset_counts = _count_candidate_support(
        _mine_frequent_itemsets(
            baskets.filter(~is_long), basket_counts["short"], min_count, config
        ),
        baskets,
        frequent_tokens,
    )
    if basket_counts["long"]:
        levels = _count_itemsets_by_level(
            baskets,
            is_long,
            frequent_tokens.withColumn("n_of_parent", lit(metrics["n"])),
            min_count,
        )
        itemset_counts = stage(
            union_all(
                [itemset_counts, *islice(levels, config.max_rule_tokens)]
            ).distinct()
        )
    support_by_verdict = stack(
        lit(2), lit(BLOCK), "blocked", lit(ALLOW), col("n") - col("blocked")
    )
    rules = itemset_counts.select(
        "*", support_by_verdict.alias("verdict", "support")
    ).withColumn("confidence", expr("support / n"))
    strong_rules = rules.filter(
        (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
    )
    return stage(_drop_redundant_rules(strong_rules.drop("n", "blocked")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose ``antecedent`` is a subset of its distinct ``tokens``."""
    candidates = join_dimension(
        urls.withColumn("token", explode("tokens")), rules, ["token"]
    )
    return candidates.filter(
        forall("antecedent", lambda token: array_contains("tokens", token))
    )


def _verdict_counts() -> tuple[Column, Column]:
    return count("*").alias("n"), count_if(col("verdict") == BLOCK).alias("blocked")


def _has_support(min_count: int) -> Column:
    return greatest("blocked", col("n") - col("blocked")) >= min_count


def _count_candidate_support(
    candidates: DataFrame, baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each distinct candidate with its rarest ``token`` and its basket counts, ``n`` and ``blocked``."""
    indexed = stage(_index_by_rarest_token(candidates, frequent_tokens))
    return stage(
        match_rules(baskets, indexed).groupBy(*indexed.columns).agg(*_verdict_counts())
    )


def _count_itemsets_by_level(
    baskets: DataFrame, is_long: Column, frequent_tokens: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield support counts for single tokens, then for the pairs, triples and so on that occur in long baskets.

    An itemset is extended only if it meets the minimum support, occurs with both verdicts, and matches fewer baskets
    than each of its parents (subsets with one token removed). Supersets of any other itemset can only give
    infrequent or redundant rules, as with tokens that always co-occur.
    """
    long_baskets = stage(baskets.filter(is_long).select("tokens").distinct())
    token_counts = frequent_tokens.select("token", "n")
    is_extendable = _has_support(min_count) & expr(
        "blocked > 0 AND blocked < n AND n < n_of_parent"
    )
    extension_tokens = F.filter(
        "tokens", lambda token: token > element_at("antecedent", -1)
    )
    level = frequent_tokens.withColumn("antecedent", array("token"))
    while True:
        yield level.drop("n_of_parent")
        extendable = level.filter(is_extendable)
        if extendable.isEmpty():
            return
        extended = match_rules(long_baskets, extendable).select(
            "antecedent", explode(extension_tokens).alias("added")
        )
        extended = stage(
            extended.select(
                array_append("antecedent", col("added")).alias("antecedent")
            ).distinct()
        )
        parents = extendable.select(col("antecedent").alias("parent"), "n")
        candidates = (
            join_dimension(
                extended.withColumn("parent", _explode_parent_itemsets()),
                parents,
                ["parent"],
            )
            .groupBy("antecedent")
            .agg(F.min("n").alias("n_of_parent"), count("*").alias("n_parents"))
            .filter(col("n_parents") == size("antecedent"))
        )
        level = _count_candidate_support(
            candidates.drop("n_parents"), baskets, token_counts
        )


def _mine_frequent_itemsets(
    baskets: DataFrame, n_baskets: int, min_count: int, config: MiningConfig
) -> DataFrame:
    """Run FP-growth to find each sorted ``antecedent`` that occurs with one verdict at least ``min_count`` times."""
    transactions = baskets.select(
        array_append("tokens", _verdict_to_item(col("verdict"))).alias("items")
    )
    min_support = (min_count - 0.5) / max(n_baskets, min_count)
    model = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    ).fit(transactions)
    antecedent = sort_array(
        array_except(
            "items", array(_verdict_to_item(lit(ALLOW)), _verdict_to_item(lit(BLOCK)))
        )
    )
    itemsets = model.freqItemsets.filter(
        size("items").between(2, config.max_rule_tokens + 1)
    )
    return itemsets.filter(size(antecedent) < size("items")).select(
        antecedent.alias("antecedent")
    )


def _verdict_to_item(verdict: Column) -> Column:
    """Encode a verdict as an item that cannot collide with any token."""
    return concat(lit("=> "), verdict)


def _index_by_rarest_token(
    candidates: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Deduplicate candidates and add the rarest ``token`` of each ``antecedent`` as the join key."""
    candidate_tokens = join_dimension(
        stage(candidates).withColumn("token", explode("antecedent")),
        frequent_tokens,
        ["token"],
    )
    return candidate_tokens.groupBy(*candidates.columns).agg(
        min_by("token", struct("n", "token")).alias("token")
    )


def _explode_parent_itemsets() -> Column:
    """Explode ``antecedent`` into one row per subset with a single token removed."""
    return explode(
        transform("antecedent", lambda token: array_except("antecedent", array(token)))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parents = rules.select(
        col("antecedent").alias("parent"), "verdict", col("confidence").alias("to_beat")
    )
    with_parents = join_dimension(
        rules.withColumn("parent", _explode_parent_itemsets()),
        parents,
        ["parent", "verdict"],
        "left",
    )
    with_thresholds = with_parents.groupBy(*rules.columns).agg(
        zeroifnull(F.max("to_beat")).alias("to_beat")
    )
    return with_thresholds.filter("confidence > to_beat").drop("to_beat")
