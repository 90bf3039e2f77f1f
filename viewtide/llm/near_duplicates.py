"""Near-duplicate detection using SuperMinHash LSH bands, with every link verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes that match in a band share a bucket, and each is compared with the bucket's representative (its first node).
   This resolves a near-duplicate group with about one comparison per member and representative.
3. Union-find merges the verified links into connected components.
4. If a bucket's other members still span several components, ``find_cross_component_links`` runs an
   exact search for links between them. Bucket sizes are therefore never capped and no candidate is lost.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from viewtide.llm.crossing_links import find_cross_component_links
from viewtide.llm.sieve import split_by_bitmap_filter
from viewtide.llm.signatures import (
    compute_band_keys,
    compute_shingle_sets,
    super_minhash,
)
from viewtide.llm.union_find import find_connected_components
from viewtide.llm.workers import with_derived_columns
from viewtide.operators.rows import with_column_evaluated_once
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    With the default 42 bands of 5 rows, the false negative rate is about 1 in 100,000 at similarity 0.75 and
    1 in 10 million at 0.8. Use fewer rows per band for a lower threshold.
    """

    words: int = 5
    percent: int = 75
    rows_per_band: int = 5


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    A row is kept if its id equals the component id. Null texts and texts without words are never linked, and a
    text shorter than the shingle size forms a single shingle. Rows that share an id are each matched on their own
    text. A group whose ids are all null has a null component id and is kept. Other columns are ignored. Empty input
    gives empty output. A task holds all the shingles of a text at once, so its memory grows with the longest text.
    """
    grouped = _assign_duplicate_groups(docs, config).withColumn(
        "component_id", col("leader.doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Rows with the same id and text are deduplicated."""
    is_leader = bool_and(col("row_key") == col("leader.row_key")).alias("is_leader")
    key_stats = (
        _assign_duplicate_groups(docs, config)
        .groupBy("row_key")
        .agg(is_leader, count("*").alias("n"))
    )
    duplicate_keys = stage(key_stats.filter("n > 1 OR NOT is_leader"))
    # Most rows have no duplicate, so prefilter to avoid shuffling their texts.
    possible_duplicates, unique_rows = split_by_bitmap_filter(
        docs.select(_row_key(), struct("*").alias("row")), duplicate_keys, "row_key"
    )
    deduplicated = possible_duplicates.dropDuplicates(["row_key"]).join(
        duplicate_keys.filter("NOT is_leader"), "row_key", "left_anti"
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and ``n_shingles``, and the ``leader`` of its group."""
    texts = docs.select(
        _row_key(), coalesce("text", lit("")).cast("binary").alias("text")
    )
    signature_schema = "n_shingles long, set_key binary, buckets array<long>"
    signatures = with_derived_columns(
        texts,
        col("text"),
        lambda batch: _compute_signatures(batch, config),
        signature_schema,
    ).drop("text")
    # Materialise the generated node ids so that they stay stable across task retries.
    signatures = stage(signatures.withColumn("node", monotonically_increasing_id()))

    leader_sort_key = struct(
        isnull("row_key.doc_id").alias("is_nameless"), "row_key.doc_id", "row_key"
    )
    nonempty_signatures = signatures.filter("n_shingles > 0")
    distinct_sets = nonempty_signatures.groupBy("set_key").agg(
        F.min("node").alias("node"),
        F.min(leader_sort_key).alias("leader"),
        first("buckets").alias("buckets"),
    )
    distinct_sets = stage(distinct_sets)
    components = _find_components(distinct_sets, texts, config)

    members = stage(
        distinct_sets.join(components, "node").select("set_key", "component", "leader")
    )
    component_leaders = stage(
        members.groupBy("component").agg(F.min("leader").alias("group_leader"))
    )
    members_with_leader = join_dimension(
        members.drop("leader"), component_leaders, ["component"]
    )
    set_leaders = distinct_sets.join(members_with_leader, "set_key", "left").select(
        "set_key", coalesce("group_leader", "leader").alias("leader")
    )
    rows = join_dimension(
        signatures.select("row_key", "n_shingles", "set_key"),
        set_leaders,
        ["set_key"],
        "left",
    )
    return rows.select(
        "row_key.doc_id",
        "row_key",
        "n_shingles",
        coalesce("leader", leader_sort_key).alias("leader"),
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    node_buckets = distinct_sets.select("node", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    non_representatives = stage(
        join_dimension(
            node_buckets, stage(buckets.filter("n > 1").drop("n")), ["bucket"]
        ).filter("node != first")
    )
    candidates = stage(
        non_representatives.selectExpr("node AS a", "first AS b").distinct()
    )

    candidate_nodes = candidates.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    candidate_keys = stage(
        distinct_sets.join(candidate_nodes, "node", "left_semi").select(
            "leader.row_key", "node"
        )
    )
    shingles = stage(_recompute_shingles(candidate_keys, texts, config.words))
    components = stage(
        find_connected_components(
            stage(_verify_candidate_pairs(candidates, shingles, config.percent))
        )
    )

    unresolved = _find_unresolved_nodes(non_representatives, components)
    if unresolved.isEmpty():
        return components
    cross_links = find_cross_component_links(
        unresolved.join(shingles, "node"), config.percent
    )
    return find_connected_components(stage(cross_links.union(components)))


def _recompute_shingles(
    candidate_keys: DataFrame, texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute shingle sets for the few candidate rows, since storing all sets would take more space than the texts."""

    def compute_shingle_lists(batch: pa.Array) -> list[pa.Array]:
        values, offsets = compute_shingle_sets(batch, shingle_size)
        return [pa.ListArray.from_arrays(offsets, values.view(np.int64))]

    prefiltered, _ = split_by_bitmap_filter(texts, candidate_keys, "row_key")
    matched = join_dimension(
        stage(prefiltered), candidate_keys, ["row_key"]
    ).dropDuplicates(["node"])
    return with_derived_columns(
        matched, col("text"), compute_shingle_lists, "shingles array<long>"
    ).select("node", "shingles")


def _verify_candidate_pairs(
    candidates: DataFrame, shingles: DataFrame, threshold_percent: int
) -> DataFrame:
    # Only join key b can be skewed: a node has at most one representative per band, but a representative is unbounded.
    with_a_set = candidates.join(shingles.toDF("a", "a_set"), "a")
    pairs = join_dimension(
        with_a_set, shingles.toDF("b", "b_set"), ["b"], census=candidates
    )
    pairs = with_column_evaluated_once(
        pairs, "shared", size(array_intersect("a_set", "b_set")).cast("long")
    )
    union_size = size("a_set") - col("shared") + size("b_set")
    return pairs.filter(100 * col("shared") >= threshold_percent * union_size).select(
        "a", "b"
    )


def _find_unresolved_nodes(
    non_representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each ``node`` and ``component`` in buckets that span components. Overlapping buckets form a ``cluster``."""
    members = non_representatives.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = stage(members.drop("first"))
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = stage(
        members.groupBy("bucket")
        .agg(F.min("node").alias("b"), is_mixed)
        .filter("is_mixed")
    )
    edges = stage(
        join_dimension(members, mixed_buckets, ["bucket"])
        .selectExpr("node AS a", "b", "component")
        .distinct()
    )
    clusters = find_connected_components(edges).toDF("node", "cluster")
    return stage(
        edges.selectExpr("a AS node", "component").distinct().join(clusters, "node")
    )


def _compute_signatures(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, list[bytes], pa.Array]:
    shingle_sets = compute_shingle_sets(texts, config.words)
    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest()
        for shingles in np.split(shingle_sets.values, shingle_sets.offsets[1:-1])
    ]
    band_keys = compute_band_keys(super_minhash(shingle_sets), config.rows_per_band)
    return (
        shingle_sets.lengths,
        digests,
        pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1) * band_keys.shape[1], band_keys.ravel()
        ),
    )
