"""Rule-based sentiment scoring of short texts, implemented by joining their tokens with a lexicon table.

The rules are the five heuristics of Hutto and Gilbert, "A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014).
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    signum,
    sqrt,
    struct,
    try_element_at,
    when,
)

from viewtide.functions.text import WHITE_SPACE
from viewtide.operators.skew import join_dimension

# A token is a run of non-whitespace characters, excluding leading and trailing ASCII punctuation.
_TOKEN_EDGE_PATTERN = rf"[^{WHITE_SPACE}\p{{Punct}}]"
_TOKEN_PATTERN = f"{_TOKEN_EDGE_PATTERN}(?:[^{WHITE_SPACE}]*{_TOKEN_EDGE_PATTERN})?"


@dataclass(frozen=True)
class SentimentRules:
    """Weights for the heuristics. The length of ``booster_reach`` also sets the lookback window for negators."""

    capitals_boost: float = 0.733
    booster_reach: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_boost: float = 0.292
    max_exclamations: int = 4
    alpha: float = 15.0


def score_sentiment(
    comments: DataFrame, lexicon: DataFrame, rules: SentimentRules = SentimentRules()
) -> DataFrame:
    """Replace ``text`` with a ``score`` between -1 and 1, or 0.0 if it contains no lexicon word.

    The other columns of ``comments`` must uniquely identify a comment. ``lexicon`` has one row per
    lowercase ``token``, with its ``valence`` and its ``kind``: word, booster or negator.
    """
    key = tuple(name for name in comments.columns if name != "text")
    tokens = comments.select(
        *key,
        col("text").rlike("[a-z]").alias("has_lower_case"),
        least(regexp_count("text", lit("!")), lit(rules.max_exclamations)).alias(
            "exclamations"
        ),
        regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    tokens = tokens.select(
        "*", posexplode_outer("tokens").alias("index", "spelling")
    ).drop("tokens")
    with_lexicon = join_dimension(
        tokens.withColumn("token", lower("spelling")), lexicon, ["token"], "left"
    )
    # Sort only the tokens that affect the score. Always keep the first so that every comment still gets a row.
    is_first = coalesce("index", lit(0)) == 0
    relevant_tokens = with_lexicon.filter(
        col("kind").isNotNull() | (col("token") == rules.contrast_word) | is_first
    )
    return (
        relevant_tokens.withColumn("strength", _adjusted_valence(key, rules))
        .groupBy(*key)
        .agg(_score(rules))
    )


# Cached because building these two expressions takes hundreds of JVM calls, and a stream needs them for every micro-batch.
@cache
def _score(rules: SentimentRules) -> Column:
    """Sum a comment's adjusted valences, apply the exclamation boost and normalize to between -1 and 1."""
    total = F.round(coalesce(F.sum("strength"), lit(0.0)), 6)
    boosted = total + signum(total) * rules.exclamation_boost * F.max("exclamations")
    return F.round(boosted / sqrt(boosted * boosted + rules.alpha), 4).alias("score")


@cache
def _adjusted_valence(key: tuple[str, ...], rules: SentimentRules) -> Column:
    """Adjust a word's valence for capitalization, boosters, negators and contrast; null for other tokens."""
    comment_window = Window.partitionBy(*key).orderBy("index")
    index, kind, valence, raw_token = (
        col(name) for name in ("index", "kind", "valence", "spelling")
    )
    has_caps_emphasis = (
        col("has_lower_case") & raw_token.rlike("[A-Z]") & ~raw_token.rlike("[a-z]")
    )
    emphasis = when(has_caps_emphasis, rules.capitals_boost).otherwise(0.0)
    negation = lit(1.0)
    for offset in range(1, len(rules.booster_reach) + 1):
        previous = lag(struct(index, kind, valence), offset).over(comment_window)
        distance_weight = try_element_at(
            lit(list(rules.booster_reach)), index - previous["index"]
        )
        previous_kind = when(distance_weight.isNotNull(), previous["kind"])
        emphasis += when(
            previous_kind == "booster", previous["valence"] * distance_weight
        ).otherwise(0.0)
        negation *= when(previous_kind == "negator", rules.negation_factor).otherwise(
            1.0
        )

    unbounded_window = comment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contrast_index = F.min(when(col("token") == rules.contrast_word, index)).over(
        unbounded_window
    )
    contrast = (
        when(index < contrast_index, rules.before_contrast)
        .when(index > contrast_index, rules.after_contrast)
        .otherwise(1.0)
    )
    return when(
        kind == "word", (valence + signum(valence) * emphasis) * negation * contrast
    )
