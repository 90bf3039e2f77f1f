"""Partition documents into size-balanced shards that co-locate linked documents, using balanced label propagation.

In each iteration, a linked document proposes a move to the shard containing most of its neighbours, and quotas
determine which moves are accepted (Ugander and Backstrom, WSDM 2013). Unlinked documents cannot affect the edge
cut, so they skip propagation and are assigned to the remaining capacity afterwards.
No Python runs on executors, and the driver collects only a few aggregates per shard.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    collect_list,
    count_if,
    crc32,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from viewtide.llm.columns import fingerprint, hash_block
from viewtide.operators.ordered import (
    RunningAggregate,
    with_preceding_aggregates,
    with_row_number,
)
from viewtide.operators.skew import join_dimension
from viewtide.sources.scratch import release_staged, stage, stage_with_metrics

_BYTES_BEFORE = {"before": RunningAggregate(F.sum, "size")}
_CONVERGENCE_THRESHOLD = 0.01


def plan_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, slack: float = 0.005
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``text_key``, ``shard`` and consecutive ``slot`` in that shard.

    ``links`` holds id pairs in columns ``a`` and ``b``; by default, identical texts are linked. The size is the
    text's UTF-8 byte length plus 1, with null treated as empty. Up to single-document granularity, no shard
    exceeds the mean size by more than the fraction ``slack``; linked groups are split if necessary. Propagation
    stops once two consecutive iterations reduce the edge cut by less than 1%. When shards tie on neighbour
    count, a document prefers its current shard, then the one containing its highest-degree neighbour.

    Linked rows with the same ``doc_id`` move together. Null ids and links to unknown ids create no connections.
    Duplicate rows each get a slot, empty input produces empty output, and other columns are ignored.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = coalesce("text", lit(""))
    metadata_cols = {
        "size": octet_length(text).cast("long") + 1,
        "text_crc32": crc32(text),
        "text_key": fingerprint(text),
    }
    doc_metadata = stage(
        _with_random_key(
            docs.select(
                "doc_id", *(col.alias(name) for name, col in metadata_cols.items())
            )
        )
    )
    mean_shard_size = (doc_metadata.agg(F.sum("size")).first()[0] or 0) / n_shards

    links = (
        (_link_exact_duplicates(doc_metadata) if links is None else links)
        .select("a", "b")
        .filter("a != b")
    )
    endpoints = (
        F.col(endpoint).cast(doc_metadata.schema["doc_id"].dataType).alias(endpoint)
        for endpoint in "ab"
    )
    edges = stage(
        links.select(*endpoints)
        .selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)")
        .distinct()
    )
    nodes = _propagate_shard_labels(
        doc_metadata, edges, n_shards, mean_shard_size * (1 + slack)
    )

    shard_sizes = _sum_bytes_by_shard(nodes, "shard", n_shards)
    assignments = stage(
        join_dimension(
            doc_metadata, nodes.select("doc_id", "shard"), ["doc_id"], "left"
        )
    )
    free_bytes = [max(mean_shard_size - size, 0) for size in shard_sizes]
    remainder = _distribute_by_capacity(
        assignments.filter("shard IS NULL"),
        free_bytes,
        mean_shard_size * n_shards - sum(shard_sizes),
    )
    sharded = stage(assignments.filter("shard IS NOT NULL").unionByName(remainder))
    numbered = with_row_number(
        sharded, "slot", ["shard"], ["draw", "doc_id"], hash_block("draw")
    )
    return numbered.select(
        "doc_id", *metadata_cols, "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    text = coalesce("text", lit(""))
    texts = docs.select(
        fingerprint(text).alias("text_key"), text.alias("text")
    ).dropDuplicates(["text_key"])
    rows = join_dimension(stage(plan), texts, ["text_key"]).select(
        "shard", "slot", "doc_id", "text"
    )
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_random_key(df: DataFrame) -> DataFrame:
    """Add a pseudorandom key, ``draw``, that differs between duplicate rows and is independent of partitioning."""
    chunk_size = 1 << 16
    counted = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("last"))
    chunks = counted.withColumn(
        "first", explode(sequence(lit(0), "last", lit(chunk_size)))
    ).hint("rebalance")
    copies = chunks.withColumn(
        "copy",
        explode(sequence("first", least("last", F.col("first") + chunk_size - 1))),
    )
    return copies.select(*df.columns, xxhash64(*df.columns, "copy").alias("draw"))


def _link_exact_duplicates(doc_metadata: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same text, which needs only one link per duplicate."""
    groups = doc_metadata.groupBy("text_key").agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    return join_dimension(
        doc_metadata, stage(groups.filter("b < last")), ["text_key"]
    ).withColumnRenamed("doc_id", "a")


def _propagate_shard_labels(
    doc_metadata: DataFrame, edges: DataFrame, n_shards: int, capacity: float
) -> DataFrame:
    """Run label propagation and return the ``shard`` and ``size`` of each linked ``doc_id``."""
    nodes, cut_history = (
        _assign_initial_shards(doc_metadata, edges, n_shards, capacity),
        [],
    )
    for iteration in count():
        metric_exprs = {"cut": F.sum("cut"), "movers": count_if(F.col("gain") > 0)}
        proposals, metrics = stage_with_metrics(
            _with_proposed_moves(nodes, edges), **metric_exprs
        )
        cut_history.append(metrics["cut"])
        if not metrics["movers"] or min(cut_history[-2:]) >= (
            1 - _CONVERGENCE_THRESHOLD
        ) * min(cut_history[:-2], default=math.inf):
            return nodes
        # Moving all nodes at once would make neighbours swap shards indefinitely. To avoid oscillation, alternate
        # between moving only towards higher-priority neighbours and letting a random half of the nodes move.
        can_move = (
            xxhash64("draw", lit(iteration)) > 0 if iteration % 2 else F.col("follows")
        )
        moves = proposals.withColumn(
            "target", when((F.col("gain") > 0) & can_move, F.col("target"))
        )
        free_bytes = [
            capacity - size for size in _sum_bytes_by_shard(nodes, "shard", n_shards)
        ]
        if any(
            requested > max(free, 0)
            for requested, free in zip(
                _sum_bytes_by_shard(moves, "target", n_shards), free_bytes
            )
        ):
            moves = moves.filter("target IS NULL").unionByName(
                _enforce_move_quotas(moves.filter("target IS NOT NULL"), free_bytes)
            )
        updated_nodes = stage(
            moves.withColumn("shard", coalesce("target", "shard")).select(
                *nodes.columns
            )
        )
        release_staged(nodes, proposals)
        nodes = updated_nodes


def _assign_initial_shards(
    doc_metadata: DataFrame, edges: DataFrame, n_shards: int, capacity: float
) -> DataFrame:
    """Split the nodes into equal byte ranges, ordered by highest-priority neighbour so that star subgraphs start together."""
    nodes, size_stats = stage_with_metrics(
        doc_metadata.groupBy("doc_id")
        .agg(F.sum("size").alias("size"), F.min("draw").alias("draw"))
        .filter(F.col("size") <= capacity)
        .join(edges.groupBy("doc_id").agg(F.count("*").alias("degree")), "doc_id"),
        total=zeroifnull(F.sum("size")),
        largest=zeroifnull(F.max("size")),
    )
    priorities = nodes.select(
        F.col("doc_id").alias("neighbour"), _node_priority().alias("senior")
    )
    top_neighbours = (
        join_dimension(edges, priorities, ["neighbour"])
        .groupBy("doc_id")
        .agg(F.max("senior").alias("senior"))
    )
    star_key = greatest("senior", _node_priority())["luck"]
    nodes = stage(
        nodes.join(top_neighbours, "doc_id", "left").select(
            *nodes.columns, star_key.alias("star")
        )
    )

    stars = stage(nodes.groupBy("star").agg(F.sum("size").alias("size")))
    stars = with_preceding_aggregates(
        stars, [], ["star"], hash_block("star"), _BYTES_BEFORE
    )
    stars = stage(
        stars.select(
            "star",
            zeroifnull("before").alias("start"),
            F.col("size").alias("star_size"),
        )
    )
    with_offsets = with_preceding_aggregates(
        join_dimension(nodes, stars, ["star"]),
        ["star"],
        ["draw"],
        hash_block("draw"),
        _BYTES_BEFORE,
    )
    # A star that spans a shard boundary goes entirely to one shard if it is small enough to fit.
    is_small = F.col("star_size") <= max(
        capacity - size_stats["total"] / n_shards, size_stats["largest"]
    )
    offset_in_star = when(is_small, F.col("star_size") / 2).otherwise(
        zeroifnull("before") + F.col("size") / 2
    )
    shard = _shard_for_offset(
        F.col("start") + offset_in_star, [1] * n_shards, size_stats["total"]
    )
    return stage(
        with_offsets.select("doc_id", "size", "draw", "degree", shard.alias("shard"))
    )


def _node_priority() -> Column:
    return struct("degree", bitwise_not("draw").alias("luck"))


def _with_proposed_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``cut`` edge count, the ``target`` shard with most of its neighbours, and the ``gain`` from moving.

    ``senior`` is the highest neighbour priority in the target shard, and ``follows`` is true if it exceeds the node's own.
    """
    priority = _node_priority()
    labels = nodes.select(
        F.col("doc_id").alias("neighbour"),
        F.col("shard").alias("target"),
        priority.alias("senior"),
    )
    neighbour_votes = (
        join_dimension(edges, labels, ["neighbour"])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("senior").alias("senior"))
        .groupBy("doc_id")
        .agg(
            F.max(struct("votes", "senior", "target")).alias("best"),
            map_from_entries(collect_list(struct("target", "votes"))).alias("votes"),
        )
    )
    internal_degree = zeroifnull(try_element_at("votes", "shard"))
    return nodes.join(neighbour_votes, "doc_id", "left").select(
        *nodes.columns,
        "best.target",
        "best.senior",
        (F.col("degree") - internal_degree).alias("cut"),
        (F.col("best.votes") - internal_degree).alias("gain"),
        (F.col("best.senior") > priority).alias("follows"),
    )


def _enforce_move_quotas(moves: DataFrame, free_bytes: Sequence[float]) -> DataFrame:
    """Set ``target`` to null for moves that exceed their quota, prioritizing higher gains and then smaller groups.

    Two shards may always swap an equal number of bytes. Beyond that, a target's free capacity is divided among
    the source shards in proportion to their requests.
    """
    shard_pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    swapped_bytes = F.sum("wanted").over(shard_pair_window) - F.max("wanted").over(
        shard_pair_window
    )
    request_fraction = F.col("wanted") / F.sum("wanted").over(
        Window.partitionBy("target")
    )
    flows = moves.groupBy("shard", "target").agg(F.sum("size").alias("wanted"))
    quotas = stage(
        flows.select(
            "shard",
            "target",
            (swapped_bytes + request_fraction * lit(free_bytes)[F.col("target")]).alias(
                "quota"
            ),
        )
    )

    flow_keys = ["shard", "target"]
    priority = [-F.col("gain"), F.col("senior.degree")]
    block = array(*priority, hash_block("draw"))
    ranked = with_preceding_aggregates(
        join_dimension(moves, quotas, flow_keys),
        flow_keys,
        [*priority, "draw", "doc_id"],
        block,
        _BYTES_BEFORE,
    )
    is_within_quota = zeroifnull("before") + F.col("size") <= F.col("quota")
    return ranked.withColumn("target", when(is_within_quota, F.col("target"))).select(
        *moves.columns
    )


def _distribute_by_capacity(
    df: DataFrame, capacities: Sequence[float], total_bytes: float
) -> DataFrame:
    """Assign each row a ``shard`` by ordering on ``draw`` and splitting ``total_bytes`` in proportion to ``capacities``."""
    with_offsets = with_preceding_aggregates(
        df, [], ["draw", "doc_id"], hash_block("draw"), _BYTES_BEFORE
    )
    midpoint = zeroifnull("before") + F.col("size") / 2
    return with_offsets.withColumn(
        "shard", _shard_for_offset(midpoint, capacities, total_bytes)
    ).drop("before")


def _shard_for_offset(
    offset: Column, capacities: Sequence[float], total_bytes: float
) -> Column:
    scale = total_bytes / (sum(capacities) or 1)
    upper_bounds = [scale * bound for bound in accumulate(capacities)]

    def binary_search(low: int, high: int) -> Column:
        mid = (low + high) // 2
        if low == high:
            return lit(low)
        return when(offset < upper_bounds[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return binary_search(0, len(capacities) - 1)


def _sum_bytes_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> list[int]:
    bytes_by_shard = dict(df.groupBy(shard_col).agg(F.sum("size")).collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(n_shards)]
