"""Exact top-k Jaccard set similarity join that avoids comparing all pairs.

Each set's items are sorted by ascending frequency. Two sets are joined on a prefix (``stem``): the
rarest items they share. A set is indexed under every prefix whose suffix (``rest``) is long enough to
meet the thresholds, which is the prefix filter of Bayardo, Ma and Srikant (WWW 2007). Two further steps
prevent a hot prefix from generating all pairs of its sets:

* Sets with the same prefix, suffix and size are equivalent candidates, so only the few with the lowest
  ids can appear in any top k. This prunes duplicates and shared templates.
* A prefix that still has many candidates is split on the next shared item, as long as that saves work.

Under any other prefix a pair's overlap is undercounted, so it never displaces a true neighbour. Hence
only a set's top k per prefix need to be shuffled. Where a prefix remains hot, passes over progressively
larger candidate samples give a lower bound on the similarity of each set's k-th neighbour. A set's
prefixes are pruned when they cannot meet this rising threshold (``bar``). For the remaining prefixes,
a bitmap of each suffix bounds a pair's overlap in a few instructions (Sandes, Teodoro and Melo, 2020),
so arrays are intersected only for the few pairs that may still meet the threshold.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewtide.operators.rows import top_k, union_all, with_column_evaluated_once
from viewtide.operators.skew import join_dimension, repartition_if_small
from viewtide.sources.scratch import release_staged, stage, stage_with_metrics

# A sampling pass is only worthwhile if some prefix's candidate count exceeds this multiple of the sample size.
_SAMPLING_MIN_RATIO = 4
_SAMPLE_GROWTH_FACTOR = 16
_BITMAP_COLUMNS = ("low_bits", "high_bits")


def find_nearest_sets(
    sets: DataFrame,
    k: int,
    min_shared: int,
    min_similarity: float,
    split_above: int = 64,
) -> DataFrame:
    """Find each set's ``k`` nearest neighbours, given columns ``id`` and ``items`` (no duplicates).

    Returns ``id``, ``rank``, ``other_id``, ``shared`` and ``similarity``.
    Neighbours meet both minimums and are ranked by similarity, then shared item count, then id.
    ``split_above`` tunes performance and does not affect the result.
    """
    is_viable = (_max_overlap() >= min_shared) & (
        _max_overlap() / col("size") >= min_similarity
    )
    # Keep k + 1 because a set may appear among its own candidates.
    postings, max_candidates = _build_prefix_index(
        _encode_items_by_frequency(sets), is_viable, k + 1, split_above
    )
    candidates = _with_bitmap(
        top_k(postings, ["stem", "rest", "size"], ["id"], k + 1, "place")
    ).select(
        "stem",
        *(
            col(name).alias(f"other_{name}")
            for name in ("id", "size", "rest", *_BITMAP_COLUMNS)
        ),
    )
    sample_sizes = list(_iter_sample_sizes(split_above, max_candidates))
    probes = _with_bitmap(
        repartition_if_small(postings, "id") if sample_sizes else postings
    ).withColumn("bar", lit(min_similarity))
    if sample_sizes:
        candidates = stage(candidates)
        probes = _tighten_thresholds(probes, candidates, sample_sizes, k, min_shared)
    return _rank_candidates(probes, candidates, k, min_shared).select(
        "id", "rank", "other_id", "shared", "similarity"
    )


def _iter_sample_sizes(min_size: int, max_candidates: int) -> Iterator[int]:
    size = max(min_size, 1)
    while _SAMPLING_MIN_RATIO * size < max_candidates:
        yield size
        size *= _SAMPLE_GROWTH_FACTOR


def _tighten_thresholds(
    probes: DataFrame,
    candidates: DataFrame,
    sample_sizes: Sequence[int],
    k: int,
    min_shared: int,
) -> DataFrame:
    """Raise each probe's threshold (``bar``) using per-prefix candidate samples of roughly the given sizes.

    Each sample includes the previous ones, so thresholds never decrease.
    """
    hot_prefixes = stage(
        candidates.groupBy("stem").count().filter(col("count") > sample_sizes[0])
    )
    sample_bucket = zeroifnull(pmod(xxhash64("stem", "other_id"), col("count")))
    bucketed = stage(
        join_dimension(candidates, hot_prefixes, ["stem"], "left")
        .withColumn("draw", sample_bucket)
        .drop("count")
    )
    updated_probes = probes
    previous_staged = hot_prefixes
    for size in sample_sizes:
        neighbours = _rank_candidates(
            updated_probes, bucketed.filter(col("draw") < size), k, min_shared
        )
        thresholds = stage(
            neighbours.filter(col("rank") == k).select("id", "similarity")
        )
        updated_probes = (
            probes.join(thresholds, "id", "left")
            .withColumn("bar", greatest("bar", "similarity"))
            .drop("similarity")
        )
        release_staged(previous_staged)
        previous_staged = thresholds
    release_staged(bucketed)
    return updated_probes


def _with_bitmap(postings: DataFrame) -> DataFrame:
    """Add a suffix bitmap. Each item flips one bit, so Hamming distance is a lower bound on the number of differing items."""
    word_index = f"pmod(shiftright(hash(item), 6), {len(_BITMAP_COLUMNS)})"
    masks = (
        f"if({word_index} = {i}, shiftleft(1L, hash(item) & 63), 0L)"
        for i in range(len(_BITMAP_COLUMNS))
    )
    words = (
        expr(f"aggregate(rest, 0L, (bits, item) -> bits ^ {mask})") for mask in masks
    )
    return postings.withColumns(dict(zip(_BITMAP_COLUMNS, words)))


def _rank_candidates(
    probes: DataFrame, candidates: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each set's top ``k`` candidates that share a prefix with it and meet its threshold (``bar``)."""

    def jaccard(overlap: Column) -> Column:
        return overlap / (col("size") + col("other_size") - overlap)

    threshold, overlap = col("bar"), col("shared")
    suffix_len = F.size("rest")
    other_suffix_len = F.size("other_rest")
    hamming_distance = expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in _BITMAP_COLUMNS)
    )
    overlap_bound = F.size("stem") + least(
        suffix_len,
        other_suffix_len,
        shiftright(suffix_len + other_suffix_len - hamming_distance, 1),
    )
    pairs = join_dimension(
        probes.filter(_max_overlap() / col("size") >= threshold), candidates, ["stem"]
    ).filter((jaccard(overlap_bound) >= threshold) & (col("id") != col("other_id")))
    verified_pairs = (
        with_column_evaluated_once(
            pairs,
            "shared",
            F.size("stem") + F.size(array_intersect("rest", "other_rest")),
        )
        .filter((overlap >= min_shared) & (jaccard(overlap) >= threshold))
        .select(
            "id", "stem", "other_id", "shared", jaccard(overlap).alias("similarity")
        )
    )
    rank_order = [desc("similarity"), desc("shared"), "other_id"]
    top_pairs = (
        top_k(verified_pairs, ["id", "stem"], rank_order, k, "place")
        .groupBy("id", "other_id")
        .agg(F.max(overlap).alias("shared"), F.max("similarity").alias("similarity"))
    )
    return top_k(top_pairs, ["id"], rank_order, k, "rank")


def _max_overlap() -> Column:
    return F.size("stem") + F.size("rest")


def _encode_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode items as integers, rarest first, with an empty prefix. Items unique to one set only count towards ``size``."""
    set_items = sets.select(
        "id", F.size("items").alias("size"), explode("items").alias("item")
    )
    shared_items = set_items.groupBy("item").count().filter(col("count") > 1)
    item_codes = stage(shared_items.withColumn("code", monotonically_increasing_id()))
    return (
        join_dimension(set_items, item_codes, ["item"])
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("count", "code")))["code"].alias("rest"))
        .withColumn("stem", _empty_item_array())
    )


def _build_prefix_index(
    sets: DataFrame, is_viable: Column, max_equivalent_sets: int, split_above: int
) -> tuple[DataFrame, int]:
    """Return the prefix index postings and the highest candidate count of any unsplit hot prefix.

    Splitting stops once prefixes that do not benefit account for half the work, since no further pass could halve it.
    """
    should_split = col("split") < col("work")
    workload_metrics = {
        "open_work": zeroifnull(F.sum(when(should_split, col("work")))),
        "fixed_work": zeroifnull(F.sum(when(~should_split, col("work")))),
        "partners": zeroifnull(F.max(when(~should_split, col("partners")))),
    }
    final_postings = []
    max_candidates = 0
    fixed_work = 0.0
    postings = _extend_prefixes(sets, is_viable)
    while True:
        hot_prefixes = _estimate_prefix_workload(postings, max_equivalent_sets).filter(
            col("partners") > split_above
        )
        hot_prefixes, hot_metrics = stage_with_metrics(
            hot_prefixes, partners=F.max("partners")
        )
        if not hot_metrics["partners"]:
            release_staged(hot_prefixes)
            return union_all([*final_postings, postings]), max_candidates
        extended = _extend_prefixes(
            join_dimension(
                postings, hot_prefixes.select("stem"), ["stem"], "left_semi"
            ),
            is_viable,
        )
        parent = F.slice("stem", 1, F.size("stem") - 1)
        work_if_split = (
            _estimate_prefix_workload(extended, max_equivalent_sets)
            .groupBy(parent.alias("stem"))
            .agg(F.sum("work").alias("split"))
        )
        workloads, totals = stage_with_metrics(
            hot_prefixes.join(work_if_split, "stem"), **workload_metrics
        )
        fixed_work += totals["fixed_work"]
        if totals["open_work"] <= fixed_work:
            release_staged(hot_prefixes, extended, workloads)
            return union_all([*final_postings, postings]), max(
                max_candidates, hot_metrics["partners"]
            )
        release_staged(hot_prefixes)
        splits = workloads.filter(should_split).select("stem", "split")
        max_candidates = max(max_candidates, totals["partners"])

        # Keep a split prefix only for pairs that share no items beyond it.
        suffix = when(col("split").isNull(), col("rest")).otherwise(_empty_item_array())
        final_postings.append(
            join_dimension(postings, splits, ["stem"], "left")
            .withColumn("rest", suffix)
            .filter(is_viable)
            .drop("split")
        )
        parents = splits.select(col("stem").alias("parent"))
        postings = join_dimension(
            extended.withColumn("parent", parent), parents, ["parent"], "left_semi"
        ).drop("parent")


def _extend_prefixes(postings: DataFrame, is_viable: Column) -> DataFrame:
    """Generate every viable posting formed by extending a prefix with one item from its suffix."""
    exploded = postings.select("*", posexplode("rest").alias("index", "item"))
    extended = exploded.withColumns(
        {
            "stem": array_append("stem", col("item")),
            "rest": F.slice("rest", col("index") + 2, F.size("rest")),
        }
    )
    return stage(extended.filter(is_viable).drop("index", "item"))


def _estimate_prefix_workload(
    postings: DataFrame, max_equivalent_sets: int
) -> DataFrame:
    """Estimate the number of candidates (``partners``) and comparisons (``work``) for each prefix."""
    equivalent_counts = postings.groupBy("stem", xxhash64("rest", "size")).count()
    n_candidates = F.sum(least("count", lit(max_equivalent_sets)))
    n_comparisons = F.sum("count") * n_candidates.cast("double")
    return equivalent_counts.groupBy("stem").agg(
        n_candidates.alias("partners"), n_comparisons.alias("work")
    )


def _empty_item_array() -> Column:
    return array().cast("array<long>")
