"""Connected components using union-find within partitions and star contraction across them."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.workers import prepare_workers
from viewtide.operators.graph import connected_components

LINKS_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])

_LINKS_PER_TASK = 1 << 19


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self._parents
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def union(self, a: int, b: int) -> None:
        min_root, max_root = sorted((self.find(a), self.find(b)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.Table:
        """Return a link from each non-root member ``a`` to its root ``b``."""
        members = list(self._parents)
        return pa.table(
            [members, [self.find(member) for member in members]], schema=LINKS_SCHEMA
        )


def find_connected_components(
    links: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the smallest reachable node.

    ``links`` must be a materialized edge list with columns ``a`` and ``b``. Each task first contracts a
    bounded-size partition of the links into stars, so the distributed algorithm needs only a few iterations.
    """
    prepare_workers(links.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        union_find = UnionFind()
        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                union_find.union(a, b)
        yield from union_find.links().to_batches()

    partitioned_links = links.select("a", "b").repartition(
        max(math.ceil(links.count() / links_per_task), 1)
    )
    return connected_components(
        partitioned_links.mapInArrow(contract_partition, "a long, b long")
    )
