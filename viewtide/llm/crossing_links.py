"""Exact set similarity join between different components, within clusters of any size.

Most clusters fit in one task. An oversized cluster is either a large component of near-duplicates with
a few outliers, or many texts that only share a passage. The large component is never compared with
itself, and texts with too many shingles unique to their component are pruned. The rest is split into
blocks, and each task searches one pair of blocks using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewtide.llm.tokens import Ragged
from viewtide.llm.union_find import UnionFind
from viewtide.llm.workers import prepare_workers
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import stage

_SHINGLES_PER_BLOCK = 1 << 20


def find_cross_component_links(
    shingle_sets: DataFrame,
    threshold_percent: int,
    block_shingles: int = _SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the same components as all similar pairs within each cluster would.

    ``shingle_sets`` has one row per ``node``, with its ``shingles``, ``component`` and ``cluster``.
    """
    prepare_workers(shingle_sets.sparkSession)
    shingle_sets = stage(shingle_sets.withColumn("size", size("shingles").cast("long")))
    block_plan = stage(_plan_cluster_blocks(shingle_sets, block_shingles))
    oversized_clusters = block_plan.filter("core IS NOT NULL").select("cluster")
    if not oversized_clusters.isEmpty():
        prunable_nodes = _find_prunable_nodes(
            stage(join_dimension(shingle_sets, oversized_clusters, ["cluster"])),
            threshold_percent,
        )
        shingle_sets = stage(shingle_sets.join(prunable_nodes, "node", "left_anti"))
        block_plan = stage(_plan_cluster_blocks(shingle_sets, block_shingles))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, threshold_percent)

    # Core blocks are numbered after the non-core blocks and are only paired with non-core blocks.
    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    block_id = when(in_core, col("n_other") + pmod(node_hash, "n_core")).otherwise(
        pmod(node_hash, "n_other")
    )
    n_paired_blocks = col("n_other") + when(in_core, 0).otherwise(col("n_core"))
    return (
        join_dimension(shingle_sets, block_plan, ["cluster"])
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            array("cluster", least(block_id, "met"), greatest(block_id, "met")).alias(
                "tile"
            ),
            "component",
            "shingles",
        )
        .groupBy("tile")
        .applyInArrow(search_tile, "a long, b long")
    )


def _plan_cluster_blocks(shingle_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return block counts per multi-component cluster. ``core`` is its largest component if it exceeds one block."""
    components = shingle_sets.groupBy("cluster", "component").agg(
        F.sum("size").alias("size")
    )
    clusters = components.groupBy("cluster").agg(
        F.sum("size").alias("size"), F.max(struct("size", "component")).alias("largest")
    )
    core = when(col("size") > block_shingles, col("largest"))
    core_size = zeroifnull(core["size"])
    return clusters.filter("size > largest.size").select(
        "cluster",
        core["component"].alias("core"),
        ceil(core_size / block_shingles).alias("n_core"),
        ceil((col("size") - core_size) / block_shingles).alias("n_other"),
    )


def _find_prunable_nodes(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each ``node`` that shares too few shingles with all other components combined to match any of them."""
    node_shingles = shingle_sets.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    shared_counts = (
        join_dimension(
            node_shingles.drop("component"),
            stage(shingle_flags.filter("crosses")),
            ["shingle"],
        )
        .groupBy("node")
        .count()
    )
    node_counts = shingle_sets.select("node", "size").join(
        shared_counts, "node", "left"
    )
    return node_counts.filter(
        100 * zeroifnull("count") < threshold_percent * col("size")
    ).select("node")


def _find_links_in_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    shingle_lists = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    _, token_ids, frequencies = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    token_sets = [
        np.sort(tokens)
        for tokens in np.split(frequency_ranks[token_ids], np.cumsum(sizes)[:-1])
    ]

    # Prefix filter: similar sets must share one of their rarest tokens. Tokens unique to one set are not indexed.
    n_singletons = np.count_nonzero(frequencies == 1)
    prefix_lengths = sizes * (100 - threshold_percent) // 100 + 1
    prefixes = [
        tokens[np.searchsorted(tokens, n_singletons) : length]
        for tokens, length in zip(token_sets, prefix_lengths)
    ]
    postings = Ragged.from_lengths(
        np.concatenate(prefixes), [len(prefix) for prefix in prefixes]
    )
    order = np.argsort(postings.values)
    posting_tokens = postings.values[order]
    posting_set_ids = postings.owners[order]

    component_ids, member_counts = np.unique(components, return_counts=True)
    in_core = components == component_ids[member_counts.argmax()]
    union_find = UnionFind()
    in_probe = np.zeros(len(frequencies), bool)
    for probe in np.flatnonzero(~in_core & (postings.lengths > 0)):
        is_candidate = np.zeros(len(token_sets), bool)
        for start, end in zip(
            *np.searchsorted(posting_tokens, [prefixes[probe], prefixes[probe] + 1])
        ):
            is_candidate[posting_set_ids[start:end]] = True
        is_candidate[probe:] &= in_core[probe:]
        in_probe[token_sets[probe]] = True
        for candidate in np.flatnonzero(is_candidate):
            if union_find.find(components[probe]) != union_find.find(
                components[candidate]
            ):
                overlap = np.count_nonzero(in_probe[token_sets[candidate]])
                if 100 * overlap >= threshold_percent * (
                    sizes[probe] + sizes[candidate] - overlap
                ):
                    union_find.union(components[probe], components[candidate])
        in_probe[token_sets[probe]] = False
    return union_find.links()
