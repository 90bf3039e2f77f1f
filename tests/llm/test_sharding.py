"""Tests for sharding by balanced label propagation."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import make_edge_case_rows, prose, table
from tests.rows import values
from viewtide.llm import queries, sharding
from viewtide.llm.sharding import plan_shards, write_shards


def _assert_shards_balanced_and_contiguous(rows, n_shards, tolerance):
    mean_size = sum(row.size for row in rows) / n_shards
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_size, rel=tolerance
        )


def test_duplicate_texts_are_assigned_to_same_shard(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    _assert_shards_balanced_and_contiguous(rows, 8, 0.06)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_small_groups_are_not_split_when_every_text_has_duplicates(spark):
    rows = plan_shards(
        table(spark, [(n, prose(n % 2000, 20)) for n in range(6000)]), 8
    ).collect()
    _assert_shards_balanced_and_contiguous(rows, 8, 0.005)
    assert len({(row.doc_id % 2000, row.shard) for row in rows}) == 2000


def test_proposed_moves_match_reference_voting_and_tie_breaking(spark):
    rng = random.Random(2)
    edges = {tuple(rng.sample(range(60), 2)) for _ in range(150)}
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    nodes = {
        n: (n, rng.getrandbits(60), len(neighbours), rng.randrange(4))
        for n, neighbours in adjacency.items()
    }
    expected = []
    for n, neighbours in sorted(adjacency.items()):
        votes = Counter(nodes[neighbour][3] for neighbour in neighbours)
        *_, target = max(
            (votes[shard], degree, -tiebreaker, shard)
            for _, tiebreaker, degree, shard in map(nodes.get, neighbours)
        )
        expected.append(
            (
                n,
                target,
                votes[target] - votes[nodes[n][3]],
                len(neighbours) - votes[nodes[n][3]],
            )
        )
    edges_df = table(
        spark,
        [(n, neighbour) for n in nodes for neighbour in adjacency[n]],
        "doc_id long, neighbour long",
    )
    assignments_df = table(
        spark, [*nodes.values()], "doc_id long, draw long, degree long, shard int"
    )
    assert (
        values(
            sharding._with_proposed_moves(assignments_df, edges_df),
            "doc_id",
            "target",
            "gain",
            "cut",
        )
        == expected
    )


def test_oversized_groups_and_duplicate_rows_are_split_across_shards(
    spark, without_broadcasts
):
    duplicate_texts = [(n, prose(0, 20)) for n in range(800)]
    duplicate_rows = [(5000, prose(1, 20))] * 800
    rows = plan_shards(
        table(
            spark,
            duplicate_texts
            + duplicate_rows
            + [(n, prose(n, 20)) for n in range(800, 1600)],
        ),
        8,
    ).collect()
    assert len(rows) == 2400
    _assert_shards_balanced_and_contiguous(rows, 8, 0.02)
    assert max(Counter(row.shard for row in rows if row.doc_id < 800).values()) > 280


def test_graph_communities_are_colocated(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(4)
    ]
    docs = table(spark, [(n, "same size") for n in range(800)])
    rows = plan_shards(
        docs,
        4,
        table(spark, [*edges, (1, None), (2, 9999)], "a int, b int"),
        slack=0.05,
    ).collect()
    _assert_shards_balanced_and_contiguous(rows, 4, 0.15)
    assert max(Counter(row.shard for row in rows).values()) <= 200 * 1.05 + 3
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.2 * len(edges)


def test_writes_all_edge_case_rows(spark, odd_docs, tmp_path):
    plan = plan_shards(odd_docs, 3)
    assert values(plan.filter("doc_id <= 1002"), "size", "text_crc32") == [
        (1, 0),
        (1, 0),
    ]
    write_shards(odd_docs, plan, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(
        (row[0], row[1] or "") for row in make_edge_case_rows()
    )
    slots_by_shard = defaultdict(list)
    for row in written:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_table(no_docs):
    assert plan_shards(no_docs, 8).collect() == []
