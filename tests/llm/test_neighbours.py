"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tests.rows import values
from viewtide.llm import queries
from viewtide.llm.neighbours import (
    Grid,
    build_index,
    estimate_candidates_for_recall,
    search,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def _brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
            :, -1
        ]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def _recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = dict(
        values(
            queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = _brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        _recall(values(queries.nearest_neighbours(spark, sample_dir)), expected) >= 0.9
    )


def test_clustered_vectors_need_few_candidates_even_for_unsampled_queries(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(12, 16)), 400, axis=0) + rng.normal(
        0, 0.2, (4800, 16)
    )
    vectors = dict(enumerate(points.astype(np.float32)))
    index = build_index(table(spark, list(vectors.items()), EMBEDDINGS_SCHEMA))
    query_df = index.entries.filter("vec_id % 10 = 0")
    n_candidates = estimate_candidates_for_recall(index, query_df, 10, max_trials=100)
    assert index.grid.sizes.sum() == 4800 and n_candidates < 1600
    actual = values(search(index, query_df, 10, n_candidates))
    assert _recall(actual, _brute_force_knn(vectors, range(0, 4800, 10), 10)) >= 0.9


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = list(rng.normal(size=(2, 9, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(
        codebooks[0] @ query[:3], codebooks[1] @ query[3:]
    ).ravel()
    cells, entries_before, actual_distances = zip(
        *Grid(codebooks, np.full(81, 2)).traverse(query)
    )
    assert list(zip(cells, entries_before)) == list(
        zip(np.argsort(distances), range(0, 162, 2))
    )
    assert np.allclose(actual_distances, np.sort(distances))


@pytest.mark.parametrize("n_entries", [1, 40, 10_000])
@pytest.mark.parametrize("second_half", [1, 0])
def test_search_radius_selects_same_cells_and_blocks_as_heap_traversal(
    n_entries, second_half
):
    rng = np.random.default_rng(4)
    grid = Grid(list(rng.normal(size=(2, 9, 3))), rng.choice([0, 1, 3, 25], 81))
    # A query whose second half is zero is equidistant from all cells in a grid row.
    query = rng.normal(size=6) * np.repeat([1, second_half], 3)
    non_empty_cells = np.flatnonzero(grid.sizes)
    cells, radius = grid.nearest_cells(query, n_entries)
    assert (
        sorted(cells)
        == non_empty_cells[
            grid.distances(query[None], non_empty_cells)[0] <= radius
        ].tolist()
    )
    assert (
        grid.entries_before(query, cells)[-1]
        < min(n_entries, grid.sizes.sum())
        <= grid.sizes[cells].sum()
    )
    positions = np.flatnonzero(np.isin(np.repeat(np.arange(81), grid.sizes), cells))
    assert grid.blocks_of_cells(cells, 7).tolist() == sorted(set(positions // 7))


def test_preserves_double_precision(spark):
    vectors = {1: [1.0, 1.0], 2: [1.0, 1.0 + 1e-12], 3: [1.0, 1.0 + 2e-12]}
    index = build_index(
        table(spark, list(vectors.items()), "vec_id long, embedding array<double>")
    )
    assert values(search(index, index.entries, 2, 3)) == _brute_force_knn(
        vectors, vectors, 2
    )


def test_skewed_cell_split_across_blocks_preserves_tie_order(spark, without_broadcasts):
    points = np.random.default_rng(3).normal(size=(300, 7)).astype(np.float32)
    vectors = {n: points[0 if n % 3 == 0 else n] for n in range(300)}
    index = build_index(table(spark, list(vectors.items()), EMBEDDINGS_SCHEMA))
    assert values(
        search(index, index.entries, 5, 300, block_rows=40)
    ) == _brute_force_knn(vectors, vectors, 5)


def test_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [math.inf, 1.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0]),
        (3, [5.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    index = build_index(
        with_conflicting_columns(table(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA))
    )
    neighbours_df = search(
        index,
        index.entries,
        20,
        estimate_candidates_for_recall(index, index.entries, 20),
    )
    assert values(neighbours_df) == _brute_force_knn(
        {1: [1, 2], 2: [-3, 0], 3: [0, 1]}, [1, 2, 3], 20
    )


def test_empty_table(spark):
    index = build_index(table(spark, [], EMBEDDINGS_SCHEMA))
    assert (
        search(
            index,
            index.entries,
            20,
            estimate_candidates_for_recall(index, index.entries, 20),
        ).collect()
        == []
    )
