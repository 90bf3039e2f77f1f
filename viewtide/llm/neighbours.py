"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies its cell
(Babenko and Lempitsky, CVPR 2012). A query's distance to a cell is the sum of its distances to
those centroids, computed as negated inner products. A heap yields the cells nearest first until they
hold enough candidates, which are then reranked on the original vectors. The distance of the last
cell is the query's search radius (``reach``), from which any task can tell which of its cells to probe.

The number of candidates needed depends on the data, so it is calibrated against brute force on sample queries.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from viewtide.llm.workers import prepare_workers, with_derived_columns
from viewtide.operators.rows import top_k, with_column_evaluated_once
from viewtide.operators.skew import join_dimension
from viewtide.session import get_shuffle_partitions
from viewtide.sources.scratch import stage

_HITS_DDL = "query_id long, vec_id long, score double"
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_ROUTE_DDL = "reach double, blocks array<long>"
_ENTRIES_PER_CELL = 48
_KMEANS_ITERATIONS = 12
_SCORES_PER_BATCH = 1 << 21
_MIN_BLOCK_ROWS = 1 << 13
_MAX_BLOCK_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class Grid:
    """The two codebooks and the entry count of each cell (pair of centroids), in row-major order."""

    codebooks: list[np.ndarray]
    sizes: np.ndarray

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def distances(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance from one query, or from each query in a batch, to each of ``cells``."""
        (row_dists, col_dists), (rows, columns) = self._half_distances(
            queries
        ), np.divmod(cells, len(self.codebooks[1]))
        return row_dists[..., rows] + col_dists[..., columns]

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (cell, number of entries in earlier cells, distance) for each non-empty cell, nearest first."""
        distances = self._half_distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        n_visited = 0
        while heap:
            distance, i, j = heapq.heappop(heap)
            cell = rows[i] * len(columns) + columns[j]
            if size := self.sizes.item(cell):
                yield cell, n_visited, distance
                n_visited += size
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))

    def nearest_cells(
        self, query: np.ndarray, n_entries: int
    ) -> tuple[np.ndarray, float]:
        """Return the nearest cells that hold ``n_entries``, including ties, and the search radius that covers them."""
        cells = []
        radius = -math.inf
        tolerance = 1e-12 * float(np.abs(query).sum() * self._largest_component)
        for cell, n_visited, distance in self.traverse(query):
            if n_visited < n_entries:
                radius = distance + tolerance
            elif distance > radius:
                break
            cells.append(cell)
        return np.array(cells, np.int64), radius

    def entries_before(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Count the entries in strictly nearer cells for each of ``cells``, ordered nearest first."""
        bin_edges = np.sort(self.distances(query, cells))
        bin_indices = np.searchsorted(
            bin_edges, np.add.outer(*self._half_distances(query)).ravel(), "right"
        )
        return (
            np.bincount(bin_indices, self.sizes, len(bin_edges) + 1)
            .cumsum()[:-1]
            .astype(np.int64)
        )

    def block_of_entries(
        self, cells: np.ndarray, salts: np.ndarray, block_rows: int
    ) -> np.ndarray:
        """Assign entries to blocks. Cells are contiguous, so small cells share a block and large ones span several."""
        return (self._starts[cells] + salts % self.sizes[cells]) // block_rows

    def blocks_of_cells(self, cells: np.ndarray, block_rows: int) -> np.ndarray:
        """Return the distinct blocks that hold entries of ``cells``."""
        first_blocks, last_blocks = (
            self.block_of_entries(cells, np.int64(salt), block_rows) for salt in (0, -1)
        )
        n_blocks = last_blocks.max(initial=0) + 2
        return np.flatnonzero(
            np.cumsum(
                np.bincount(first_blocks, None, n_blocks)
                - np.bincount(last_blocks + 1, None, n_blocks)
            )
        )

    def _half_distances(self, queries: np.ndarray) -> list[np.ndarray]:
        return [
            -(half @ codebook.T)
            for codebook, half in zip(
                self.codebooks, np.array_split(queries, 2, axis=-1)
            )
        ]

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def _largest_component(self) -> float:
        return max(np.abs(codebook).max() for codebook in self.codebooks)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` is a staged table of ``vec_id``, ``vector`` and ``cell``."""

    grid: Grid
    entries: DataFrame


def build_index(
    embeddings: DataFrame, max_sample: int = 16_384, max_centroids: int = 2048
) -> MultiIndex:
    """Index every ``embedding``. Only the codebooks are fitted on a sample, of at most ``max_sample`` vectors.

    Rows with a null ``vec_id`` are dropped, as are vectors that are null, zero or contain null or non-finite
    components. Duplicate ids keep the minimum vector in array order. Short vectors are zero-padded.
    Other columns are ignored, and empty input gives an empty index.

    Codebook size grows with the square root of the row count. ``max_centroids`` caps the broadcast size,
    which is 8 bytes per pair of centroids.
    """
    # Keep float32 input as it is for storage and shuffles. It is upcast losslessly when scores are computed.
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vector = col("embedding").cast(f"array<{element_type}>")
    zero = lit(0).cast(element_type)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    vectors = stage(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(vector).alias("vector")
        )
    )
    n_vectors, n_dims = vectors.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(2))
    ).first()
    vectors = vectors.withColumn(
        "vector", concat("vector", array_repeat(zero, n_dims - F.size("vector")))
    )

    sample = (
        _to_matrix(_sample_vectors(vectors, max_sample)["vector"])
        if n_vectors
        else np.zeros((1, n_dims))
    )
    n_centroids = min(
        math.isqrt(n_vectors // _ENTRIES_PER_CELL) + 1, max_centroids, len(sample)
    )
    codebooks = [
        _fit_kmeans(half, n_centroids) for half in np.array_split(sample, 2, axis=1)
    ]

    def quantise(list_array: pa.Array) -> list[np.ndarray]:
        row, column = map(
            _nearest_centroid,
            np.array_split(_to_matrix(list_array), 2, axis=1),
            codebooks,
        )
        return [row * n_centroids + column]

    entries = stage(with_derived_columns(vectors, col("vector"), quantise, "cell long"))
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_centroids**2, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(Grid(codebooks, sizes), entries)


def estimate_candidates_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    max_trials: int = 256,
) -> int:
    """Estimate the candidate count needed for ``recall``, using brute-force search on up to ``max_trials`` queries."""
    prepare_workers(queries.sparkSession)
    sample_queries = _sample_vectors(queries, max_trials)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                sample_queries, pa.table(batch), k, grid=None
            ).to_batches()

    ground_truth = _select_top_k(
        index.entries.mapInArrow(brute_force_search, _HITS_DDL), k
    )
    cells_by_query = defaultdict(list)
    for query_id, cell in (
        index.entries.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "cell")
        .collect()
    ):
        cells_by_query[query_id].append(cell)
    candidate_counts = []
    for query in sample_queries.to_pylist():
        cells = np.array(cells_by_query[query["vec_id"]], np.int64)
        candidate_counts.extend(
            index.grid.entries_before(np.array(query["vector"]), cells) + 1
        )
    return int(np.quantile(candidate_counts or [0], recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    n_candidates: int,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    ``queries`` needs a unique ``vec_id`` and a ``vector`` in the same format as the entries. The entry with a query's
    own id is excluded, and ties go to the smaller id. If there are fewer than ``k`` entries, all are returned.
    Each task handles at most about ``block_rows`` entries and queries, regardless of cell skew. A query is staged
    once and replicated to every block it probes, so the default block size grows with the index, up to 32 MB.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    block_rows = block_rows or _choose_block_rows(
        index.grid, get_shuffle_partitions(spark)
    )
    broadcast_grid = spark.sparkContext.broadcast(index.grid)

    def route_queries(vectors: pa.Array) -> tuple[list[float], list[np.ndarray]]:
        grid, radii, blocks = broadcast_grid.value, [], []
        for query in _to_matrix(vectors):
            cells, radius = grid.nearest_cells(query, max(n_candidates, k + 1))
            radii.append(radius)
            blocks.append(grid.blocks_of_cells(cells, block_rows))
        return radii, blocks

    @arrow_udf("long")
    def assign_block(cells: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_grid.value.block_of_entries(
                cells.to_numpy(), salts.to_numpy(), block_rows
            )
        )

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return _rerank(probes, entries, k, broadcast_grid.value)

    entries = with_column_evaluated_once(
        index.entries, "block", assign_block("cell", xxhash64("vec_id"))
    )
    routes = with_derived_columns(
        queries.select("vec_id", "vector"), col("vector"), route_queries, _ROUTE_DDL
    )
    probes = stage(routes).withColumn("block", explode("blocks")).drop("blocks")
    block_salts = stage(
        probes.groupBy("block").agg(ceil(count("*") / block_rows).alias("n_turns"))
    )
    probes = join_dimension(probes, block_salts, ["block"]).withColumn(
        "turn", pmod(xxhash64("vec_id"), "n_turns")
    )
    block_salts = block_salts.select(
        "block", explode(sequence(lit(0), col("n_turns") - 1)).alias("turn")
    )
    cogrouped = probes.groupBy("block", "turn").cogroup(
        entries.join(block_salts, "block").groupBy("block", "turn")
    )
    return _select_top_k(cogrouped.applyInArrow(rerank, _HITS_DDL), k)


def _choose_block_rows(grid: Grid, n_tasks: int) -> int:
    return min(
        max(int(grid.sizes.sum()) // n_tasks, _MIN_BLOCK_ROWS),
        max(_MAX_BLOCK_COMPONENTS // grid.width, 1),
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return (
        vectors.select("vec_id", "vector")
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(list_array), -1)
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [
            (batch @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)
            for batch in batches
        ]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. Points are deduplicated, since extra centroids cannot separate duplicates."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (n_centroids, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroid(points, centroids)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids


def _rerank(probes: pa.Table, entries: pa.Table, k: int, grid: Grid | None) -> pa.Table:
    """Return each probe's top ``k`` entries from cells within its ``reach``, or from all cells if ``grid`` is None."""
    hits = [_HITS_SCHEMA.empty_table()]
    if not len(entries):
        return hits[0]
    entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    cells = entries["cell"].to_numpy()
    max_component = np.abs(vectors).max()
    batch_size = _SCORES_PER_BATCH // max(len(ids), _MIN_BLOCK_ROWS) + 1
    for start in range(0, len(probes), batch_size):
        batch = probes.slice(start, batch_size)
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["vector"])
        if grid:
            scores = _score_probed_cells(
                grid, queries, batch["reach"].to_numpy(), vectors, cells
            )
        else:
            scores = queries @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        # Rounding in a matrix product varies by position, so rescore the top k and near-ties with a sequential sum.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * max_component
        thresholds = (
            np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            - tolerance
        )
        hit_ids, hit_scores = [], []
        for query, query_scores, threshold in zip(
            queries, scores, np.nan_to_num(thresholds)
        ):
            candidates = np.flatnonzero(query_scores >= threshold)
            exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_indices = np.lexsort((ids[candidates], -exact_scores))[:k]
            hit_ids.append(ids[candidates[top_indices]])
            hit_scores.append(exact_scores[top_indices])
        hit_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in hit_ids]
        )
        hits.append(
            pa.table(
                [hit_query_ids, np.concatenate(hit_ids), np.concatenate(hit_scores)],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)


def _score_probed_cells(
    grid: Grid,
    queries: np.ndarray,
    radii: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute query-by-entry inner products only for the cells that each query probes. ``cells`` must be sorted."""
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    is_outside_radius = grid.distances(queries, cells[starts]).T > radii
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for query_indices, (start, end) in zip(
        map(np.flatnonzero, ~is_outside_radius), pairwise([*starts, len(cells)])
    ):
        if len(query_indices):
            scores[query_indices, start:end] = (
                queries[query_indices] @ vectors[start:end].T
            )
    return scores
