"""Iterative algorithms on undirected graphs, represented as edge lists with endpoint columns ``a`` and ``b``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from viewtide.operators.rows import union_all
from viewtide.operators.skew import find_hot_keys, held_by_key, join_dimension
from viewtide.sources.scratch import release_staged, stage, stage_with_metrics

_STEPS_PER_STAGE = 4


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_steps: int = 400,
) -> DataFrame:
    """Return ``node``, ``degree``, ``strength`` and PageRank ``score`` for edges with a ``weight`` column.

    The relative error of each score is at most ``tolerance``.
    """
    edges = stage(edges.select("a", "b", "weight"))
    arcs = _symmetrize_edges(edges)
    nodes = stage(
        arcs.groupBy("a").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )

    # Scores average 1 until the final normalization, so the iteration does not need the node count.
    scores = nodes.select(
        "a", *(lit(1.0).alias(name) for name in ("score", "earlier", "boost"))
    )
    metric_exprs = {
        "residual": zeroifnull(F.max("residual")),
        "total": F.sum("earlier"),
    }
    previous_staged = edges
    with _pagerank_step(arcs, nodes, damping) as update_scores:
        for _ in range(0, max_steps, _STEPS_PER_STAGE):
            for _ in range(_STEPS_PER_STAGE):
                scores = update_scores(scores)
            scores, metrics = stage_with_metrics(scores, **metric_exprs)
            release_staged(previous_staged)
            previous_staged = scores
            if 2 * metrics["residual"] / (1 - damping) <= tolerance:
                score = (col("earlier") / lit(metrics["total"])).alias("score")
                return nodes.join(scores, "a").select(
                    col("a").alias("node"), "degree", "strength", score
                )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


@contextmanager
def _pagerank_step(
    arcs: DataFrame, nodes: DataFrame, damping: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs one PageRank iteration, valid only inside the ``with`` block.

    It moves each ``score`` to ``earlier``, records its ``residual`` and computes the next score. Each update
    is extrapolated by ``boost``, the Chebyshev acceleration factor (Golub and Varga, 1961). An undirected
    graph has a real spectrum, on which this converges in under a third of the iterations.
    """
    share = damping * col("weight") / col("strength")
    transitions = join_dimension(arcs, nodes, ["a"]).select(
        "a", "b", share.alias("share")
    )
    hot_keys = find_hot_keys(arcs, ["a"])
    # A self-loop with a null share carries each node's state to the next iteration, which saves a join.
    links = stage(
        hot_keys.deal(union_all([transitions, nodes.select("a", col("a").alias("b"))]))
    )

    def node_state(name: str) -> Column:
        return F.max(when(col("share").isNull(), col(name)))

    power_step = (1 - damping) + F.sum(col("share") * col("score"))
    updates = [
        (
            node_state("earlier")
            + node_state("boost") * (power_step - node_state("earlier"))
        ).alias("score"),
        node_state("score").alias("earlier"),
        F.abs(power_step - node_state("score")).alias("residual"),
        (
            1
            / (
                1
                - damping**2
                / 4
                * when(node_state("boost") == 1, 2).otherwise(node_state("boost"))
            )
        ).alias("boost"),
    ]

    with held_by_key(links, ["a", "_shard"]) as partitioned_links:

        def update_scores(scores: DataFrame) -> DataFrame:
            # Use a shuffle hash join, since a broadcast would send all scores through the driver on every iteration.
            messages = partitioned_links.join(
                hot_keys.repeat(scores).hint("shuffle_hash"), ["a", "_shard"]
            )
            return messages.groupBy(col("b").alias("a")).agg(*updates)

        yield update_scores
    release_staged(links)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the smallest node connected to it.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014). The number of iterations
    grows with the logarithm of a component's size, not with its diameter. Each iteration releases the
    previous one's staged tables, so scratch space holds at most three copies of the edges.
    """
    # From here on, every edge is directed from its larger endpoint, a, to its smaller endpoint, b.
    directed_edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    directed_edges = stage(directed_edges.filter("a != b").distinct())
    while not _is_star_forest(directed_edges):
        # Large-star links each node's larger neighbours to its neighbourhood's minimum; small-star then links the rest.
        large_star = _with_min_neighbour(_symmetrize_edges(directed_edges)).filter(
            "b > a"
        )
        large_star = stage(
            large_star.select(
                col("b").alias("a"), col("smallest").alias("b")
            ).distinct()
        )
        small_star = _with_min_neighbour(large_star).select(
            explode(array("a", "b")).alias("end"), "smallest"
        )
        previous_edges = directed_edges
        directed_edges = stage(small_star.toDF("a", "b").filter("a != b").distinct())
        release_staged(previous_edges, large_star)
    return directed_edges.union(directed_edges.select("b", "b").distinct()).toDF(
        "node", "component"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.withColumns({"a": col("b"), "b": col("a")}))


def _with_min_neighbour(arcs: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of ``a`` and all the nodes it points to."""
    return join_dimension(
        arcs, arcs.groupBy("a").agg(least("a", F.min("b")).alias("smallest")), ["a"]
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    nodes = (
        _symmetrize_edges(directed_edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("smallest"))
    )
    return nodes.filter("smallest < a AND degree > 1").isEmpty()
