"""Quality rules: reject documents that are statistical outliers for their language and source.

Two fixed rules remove very short and very repetitive texts. The remaining texts are mapped to feature
vectors of transformed ratios, and rejected if they lie too far from the robust centre of their group.
Length is not a feature, because a long text is not a bad one. No Python runs on executors.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from viewtide.llm.columns import WORD_PATTERN, let
from viewtide.llm.outliers import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3
# Minimum scale of each feature in ``_build_feature_vector``, so that even uniform groups tolerate harmless variation.
_FEATURE_SCALE_FLOORS = (0.08, 0.045, 0.14, 0.15, 0.09, 0.09)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. ``coverage`` is the fraction of a normally distributed group within the accepted distance.

    A group of n texts gives its own estimate the weight n^2 / (n^2 + ``prior_texts``^2). The remaining weight goes to
    the estimate for its language, which is shrunk towards the corpus-wide estimate in the same way.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    coverage: float = 0.9999
    support: float = 0.75
    prior_texts: float = 12


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the full-text ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for every row.

    A null or empty text has all-zero counts and fails the fixed rules; a text that fails them has a null
    distance. A null ``lang`` or ``source`` is treated as a regular value, and rows are not deduplicated. Small
    groups are shrunk towards their parent groups, by a weight that varies smoothly with group size. Empty input
    gives empty output, and other columns are ignored. A task holds all the words of a text at once, so its
    memory use grows with the longest text.
    """
    assessed = _evaluate_quality_rules(docs, col("doc_id"), rules)
    return assessed.select(
        col("carried").alias("doc_id"), *STATISTICS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    return (
        _evaluate_quality_rules(docs, struct("*"), rules)
        .filter("kept")
        .select("carried.*")
    )


def _evaluate_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    # Group keys, ordered from most to least specific.
    groups = array(_group_key("lang", "source"), _group_key("lang"), _group_key())
    stats_df = _with_statistics(
        docs.select(passthrough_col.alias("carried"), groups.alias("groups"), "text")
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    features_df = stage(stats_df).withColumns(
        {
            "base_failed": base_failed,
            "point": when(~base_failed, _build_feature_vector()),
        }
    )

    passed_df = features_df.filter(~col("base_failed"))
    fits = fit_robust_covariance(
        passed_df.select(explode("groups").alias("group"), "point"),
        _FEATURE_SCALE_FLOORS,
        rules.support,
    )
    group_levels = (
        passed_df.select("groups")
        .distinct()
        .select("groups", posexplode("groups").alias("width", "group"))
    )
    group_levels = join_dimension(group_levels, stage(fits), ["group"])
    coarsest_first = sort_array(
        collect_list(struct("width", "n_points", "centre", "precision")), asc=False
    )
    shrunk_fits = group_levels.groupBy("groups").agg(
        let(coarsest_first, partial(_shrink_group_estimates, rules.prior_texts)).alias(
            "fit"
        )
    )
    group_fits = stage(shrunk_fits.select("groups", "fit.*"))

    max_distance = (
        chi_squared_quantile(rules.coverage, len(_FEATURE_SCALE_FLOORS)) ** 0.5
    )
    return (
        join_dimension(features_df, group_fits, ["groups"], "left")
        .withColumn(
            "distance", sqrt(squared_mahalanobis_distance(len(_FEATURE_SCALE_FLOORS)))
        )
        .withColumn(
            "kept", ~col("base_failed") & (zeroifnull("distance") <= max_distance)
        )
    )


def _shrink_group_estimates(prior_texts: float, fits: Column) -> Column:
    """Shrink each nested group's fit towards its parent's, and return the last ``centre`` and ``precision``.

    Precisions are blended rather than covariances: in a small group one junk text can inflate the covariance without
    bound, but it cannot lower the precision below 0.
    """

    def blend(parent: Column, child: Column) -> Column:
        weight = 1 / (1 + F.pow(prior_texts / child["n_points"], 2))
        blended = (
            zip_with(
                child[name], parent[name], lambda a, b: b + weight * (a - b)
            ).alias(name)
            for name in fields
        )
        return struct(*blended)

    fields = ("centre", "precision")
    return aggregate(
        fits, struct(*(fits[0][name].alias(name) for name in fields)), blend
    )


def _group_key(*columns: str) -> Column:
    return xxhash64(
        lit(len(columns)), *(part for name in columns for part in (isnull(name), name))
    )


def _build_feature_vector() -> Column:
    """Return the log of the mean word length and five ratios, arcsine-transformed to stabilise their variance."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(least(try_divide(numerator, denominator), lit(1.0))))

    return array(
        log(try_divide("word_chars", "n_words")),
        arcsine_ratio("n_symbols", "word_chars"),
        arcsine_ratio("n_dup_lines", "n_lines"),
        arcsine_ratio("n_repeat_words", "n_words"),
        arcsine_ratio("n_capitals", "word_chars"),
        arcsine_ratio("n_non_letters", "word_chars"),
    )


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``STATISTICS`` and ``n_lines``.

    Each intermediate column is used more than once, which keeps the optimizer from inlining it.
    """
    text = coalesce("text", lit(""))
    intermediate_cols = {
        "windows": sort_array("windows"),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        "unusual": regexp_replace(
            text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
        ),
    }
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("unusual", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_capitals": length(regexp_replace("unusual", r"\P{L}+", "")),
        "n_non_letters": length(regexp_replace("unusual", r"\p{L}+", "")),
        "n_lines": size("lines"),
    }
    # Within a single expression the words stay JVM objects, which are much faster to index than a serialised column.
    words_and_windows = inline(
        transform(array(regexp_extract_all(text, lit(WORD_PATTERN), 0)), _with_windows)
    )
    return (
        texts.select("*", words_and_windows)
        .withColumns(intermediate_cols)
        .select(
            *texts.drop("text").columns,
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def _with_windows(words: Column) -> Column:
    """Return a struct of ``words`` and their n-gram ``windows``.

    Each window packs its hash into the high 32 bits and its position into the low 32, so equal n-grams sort together.
    """

    def encode_window(first_word: Column, position: Column) -> Column:
        window_hash = xxhash64(
            first_word,
            *(get(words, position + offset) for offset in range(1, _WINDOW_SIZE))
        )
        return shiftleft(window_hash, 32).bitwiseOR(position)

    return struct(
        words.alias("words"), transform(words, encode_window).alias("windows")
    )


def _count_repeated_words() -> Column:
    """Count the words covered by repeated windows. Hash matches are verified against the words to rule out collisions."""

    def pair_if_same_hash(window: Column, next_window: Column) -> Column:
        has_same_hash = shiftright(window.bitwiseXOR(next_window), 32) == 0
        return when(has_same_hash, array(window, next_window)).otherwise(array())

    def decode_window(window: Column) -> Column:
        # The last two windows of a text are truncated, so they never match another window.
        position = window.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice("words", position + 1, _WINDOW_SIZE)).alias("words"),
            position.alias("at"),
        )

    def keep_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return F.filter(sorted_windows, is_duplicate)

    hash_matches = zip_with(
        "windows", F.slice("windows", 2, size("windows")), pair_if_same_hash
    )
    repeated_windows = let(
        sort_array(transform(array_distinct(flatten(hash_matches)), decode_window)),
        keep_duplicates,
    )
    covered_positions = transform(
        repeated_windows,
        lambda window: array(
            *(window["at"] + offset for offset in range(_WINDOW_SIZE))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))
