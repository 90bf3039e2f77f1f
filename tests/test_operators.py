"""Tests that compare the distributed operators with brute-force results on synthetic, skewed data."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from tests.executions import recorded
from tests.rows import values
from viewtide.operators.graph import connected_components, pagerank
from viewtide.operators.ordered import (
    RunningAggregate,
    magnitude_block,
    with_quantile_blocks,
    with_preceding_aggregates,
)
from viewtide.operators.quantiles import exact_quantiles
from viewtide.operators.rows import dedupe_first, dedupe_last
from viewtide.operators.search import find_first_at_least
from viewtide.operators.similarity import find_nearest_sets
from viewtide.operators.skew import find_hot_keys, join_dimension, salted_join
from viewtide.sources.scratch import stage


def make_staged_df(spark, rows, *columns):
    return stage(
        spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))
    )


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 fact rows, of which a third have key 0 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 1000)
    return stage(spark.range(30_000).withColumn("key", key))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(spark, skewed, how):
    dimension_df = spark.range(1500).select(
        (col("id") % 750).alias("key"), col("id").alias("value")
    )
    assert values(join_dimension(skewed, dimension_df, ["key"], how)) == values(
        skewed.join(dimension_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_dimension_join_spreads_hot_keys_across_partitions(spark, configure, skewed):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    dimension_df = spark.range(1000).toDF("key")
    assert get_max_partition_share(skewed.join(dimension_df, "key", "left")) > 0.33
    assert (
        get_max_partition_share(join_dimension(skewed, dimension_df, ["key"], "left"))
        < 0.08
    )
    duplicates_df = skewed.select("key").coalesce(1)
    assert (
        get_max_partition_share(
            join_dimension(duplicates_df, dimension_df, ["key"], "left")
        )
        < 0.08
    )


def test_salting_is_independent_of_shuffled_row_order(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    staged_dfs = (
        stage(skewed.coalesce(1).sortWithinPartitions(order))
        for order in ("id", desc("id"))
    )
    ascending_df, descending_df = (df.repartition(3, "id") for df in staged_dfs)
    assert ascending_df.collect() != descending_df.collect()
    assert values(hot_keys.deal(ascending_df)) == values(hot_keys.deal(descending_df))


def test_salting_is_deterministic_across_file_rereads(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    first_run, second_run = (values(hot_keys.deal(skewed)) for _ in range(2))
    assert first_run == second_run
    assert len({salt for _, key, salt in first_run if key == 0}) > 1


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, find_hot_keys(skewed, ["key"]), "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            skewed,
            skewed.select(col("key").cast("int")),
            find_hot_keys(skewed, ["key"]),
        )


@pytest.mark.parametrize("only_hot_keys", [False, True])
def test_running_aggregates_span_blocks_with_balanced_partitions(
    configure, skewed, only_hot_keys
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    aggregates = {
        "total": RunningAggregate(F.sum, "id"),
        "previous": RunningAggregate(F.max, "id"),
    }
    hot_keys = find_hot_keys(skewed, ["key"]) if only_hot_keys else None
    result_df = with_preceding_aggregates(
        skewed, ["key"], ["id"], floor(col("id") / 100), aggregates, hot_keys
    )

    expected, totals, previous = [], {}, {}
    for row_id, key in values(skewed):
        expected.append((row_id, key, totals.get(key), previous.get(key)))
        totals[key], previous[key] = totals.get(key, 0) + row_id, row_id
    assert values(result_df) == expected
    assert get_max_partition_share(result_df) < 0.08


def test_block_ids_are_monotonic_in_value(spark):
    numbers = [-(2**63), -5, -1, 0, 1, 2, *range(10**12, 10**12 + 1000), 2**63 - 1]
    df = with_quantile_blocks(
        make_staged_df(spark, zip(numbers), "n"), "n", "even"
    ).withColumn("sized", magnitude_block("n"))
    _, quantile_blocks, magnitude_blocks = zip(*values(df))
    assert list(quantile_blocks) == sorted(quantile_blocks) and list(
        magnitude_blocks
    ) == sorted(magnitude_blocks)
    assert max(Counter(quantile_blocks).values()) < 100


def test_weighted_quantiles_match_numpy_on_repeated_values(spark):
    rng = random.Random(3)
    rows = [
        (group, int(rng.paretovariate(0.3)) - 5, rng.randint(1, 9))
        for group in ["a", "a", "b", None] * 200
    ]
    rows += [("one", 7, 1), ("ties", 7, 50), ("a", None, 99), ("only nulls", None, 1)]
    percentiles = [0, 33, 50, 75, 90, 100]
    result_df = exact_quantiles(
        make_staged_df(spark, rows, "g", "x", "w"),
        "x",
        percentiles,
        by=["g"],
        weight="w",
    )

    expected = []
    for group in ["a", "b", "one", "ties", None]:
        repeated = [
            x
            for g, x, weight in rows
            if g == group and x is not None
            for _ in range(weight)
        ]
        expected += [
            (group, p, pytest.approx(np.percentile(repeated, p)), len(repeated))
            for p in percentiles
        ]
    assert values(result_df) == expected


def test_dedupe_keeps_whole_rows_including_nulls(spark):
    df = make_staged_df(
        spark,
        [("a", 2, "late"), ("a", 1, None), ("b", 5, "only")],
        "key",
        "line",
        "title",
    )
    assert values(dedupe_first(df, ["key"], ["line"])) == [
        ("a", 1, None),
        ("b", 5, "only"),
    ]
    assert values(dedupe_last(df, ["key"], ["line"])) == [
        ("a", 2, "late"),
        ("b", 5, "only"),
    ]


def test_find_first_at_least_searches_multiple_chunk_levels(spark):
    rng = random.Random(4)
    series_by_key = {
        "long": list(accumulate(rng.randint(-5, 5) for _ in range(400))),
        "falling": list(range(40, 0, -1)),
    }
    points = [
        (key, position, value)
        for key, series in series_by_key.items()
        for position, value in enumerate(series)
    ]
    probes = [
        (key, position, value + rng.randint(0, 30)) for key, position, value in points
    ]
    series_df = make_staged_df(spark, points, "key", "place", "value")
    probes_df = make_staged_df(spark, probes, "key", "after", "threshold")

    def linear_search(key: str, after: int, threshold: int) -> int | None:
        return next(
            (
                position
                for position, value in enumerate(series_by_key[key])
                if position > after and value >= threshold
            ),
            None,
        )

    result_df = find_first_at_least(series_df, probes_df, "key", chunk_size=5)
    assert values(result_df, "key", "after", "found.place") == sorted(
        (*probe[:2], linear_search(*probe)) for probe in probes
    )


def make_random_sets(kind: str) -> list[list[int]]:
    rng = random.Random(5)
    generators = {
        "small vocabulary": lambda n: rng.sample(range(12), rng.randint(0, 8)),
        "shared template": lambda n: [
            *range(6),
            *rng.sample(range(10, 40), rng.randint(0, 3)),
            100 + n,
        ],
        "copies": lambda n: [1, 2, 3, 4] if n % 3 else rng.sample(range(8), 4),
        "near copies of a long list": lambda n: rng.sample(range(24), 20),
    }
    return [generators[kind](n) for n in range(300)]


@pytest.mark.parametrize(
    "kind",
    ["small vocabulary", "shared template", "copies", "near copies of a long list"],
)
def test_nearest_sets_are_exact_when_prefix_groups_are_split(spark, kind):
    sets = [set(items) for items in make_random_sets(kind)]
    expected = []
    for set_id, items in enumerate(sets):
        candidates = [
            (i, len(items & other), len(items | other))
            for i, other in enumerate(sets)
            if i != set_id
        ]
        neighbours = sorted(
            (-n_shared / n_union, -n_shared, i)
            for i, n_shared, n_union in candidates
            if n_shared >= max(3, n_union / 2)
        )
        expected += [
            (set_id, rank, i, -neg_shared, -neg_jaccard)
            for rank, (neg_jaccard, neg_shared, i) in enumerate(neighbours[:5], start=1)
        ]

    sets_df = make_staged_df(spark, enumerate(make_random_sets(kind)), "id", "items")
    assert (
        values(
            find_nearest_sets(
                sets_df, k=5, min_shared=3, min_similarity=0.5, split_above=8
            )
        )
        == expected
    )


@pytest.mark.parametrize("split_above", [8, 1], ids=["one trial", "two trials"])
def test_nearest_sets_are_exact_for_small_vocabulary(spark, split_above):
    rng = random.Random(8)
    sets = [set(rng.sample(range(30), 20)) for _ in range(150)]
    expected = []
    for set_id, items in enumerate(sets):
        neighbours = sorted(
            (-len(items & other), other_id)
            for other_id, other in enumerate(sets)
            if other_id != set_id
        )
        expected += [
            (set_id, rank, other_id, -neg_shared, -neg_shared / (40 + neg_shared))
            for rank, (neg_shared, other_id) in enumerate(neighbours[:5], 1)
        ]
    sets_df = make_staged_df(spark, enumerate(map(sorted, sets)), "id", "items")
    assert (
        values(
            find_nearest_sets(
                sets_df, k=5, min_shared=3, min_similarity=0.5, split_above=split_above
            )
        )
        == expected
    )


def test_nearest_sets_are_exact_when_set_size_exceeds_bitmap_width(spark):
    rng = random.Random(9)
    sets = [set(rng.sample(range(220), rng.randint(120, 200))) for _ in range(20)]
    expected = []
    for set_id, items in enumerate(sets):
        candidates = [
            (i, len(items & other), len(items | other))
            for i, other in enumerate(sets)
            if i != set_id
        ]
        neighbours = sorted(
            (-n_shared / n_union, -n_shared, i)
            for i, n_shared, n_union in candidates
            if n_shared >= n_union / 2
        )
        expected += [
            (set_id, rank, i, -neg_shared, -neg_jaccard)
            for rank, (neg_jaccard, neg_shared, i) in enumerate(neighbours[:5], start=1)
        ]
    sets_df = make_staged_df(spark, enumerate(map(sorted, sets)), "id", "items")
    assert (
        values(find_nearest_sets(sets_df, k=5, min_shared=3, min_similarity=0.5))
        == expected
    )


def test_pagerank_matches_closed_form_solution(spark):
    rng = random.Random(6)
    # A star and a long, slow-mixing path. Both are bipartite, which is the worst case for convergence.
    edges = [(0, leaf, rng.randint(1, 50)) for leaf in range(1, 40)] + [
        (n, n + 1, 3) for n in range(40, 99)
    ]
    weights = np.zeros((100, 100))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(100) - 0.85 * weights / weights.sum(axis=0), np.full(100, 0.15 / 100)
    )

    _, degrees, strengths, scores = zip(
        *values(pagerank(make_staged_df(spark, edges, "a", "b", "weight")))
    )
    assert scores == pytest.approx(expected, rel=1e-6)
    assert sum(scores) == pytest.approx(1, abs=1e-12)
    assert list(degrees) == list((weights > 0).sum(axis=0)) and list(strengths) == list(
        weights.sum(axis=0)
    )


def test_pagerank_broadcast_count_does_not_grow_with_iterations(spark):
    edges_df = make_staged_df(
        spark, [(n, n + 1, 1) for n in range(6)], "a", "b", "weight"
    )
    plans_per_run = []
    for tolerance in (10, 0.01):
        with recorded(spark) as run:
            pagerank(edges_df, tolerance=tolerance)
        plans_per_run.append(run.plans)
    short_run_plans, long_run_plans = plans_per_run
    assert len(long_run_plans) > len(short_run_plans)
    assert "".join(long_run_plans).count("BroadcastExchange") == "".join(
        short_run_plans
    ).count("BroadcastExchange")


def test_connected_components_converge_on_long_chains(spark):
    nodes = random.Random(7).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )
    assert (
        values(connected_components(make_staged_df(spark, edges, "a", "b"))) == expected
    )


@pytest.mark.parametrize(
    ("algorithm", "n_tables"), [(connected_components, 1), (pagerank, 2)]
)
def test_graph_algorithms_clean_up_intermediate_tables(
    spark, configure, tmp_path, algorithm, n_tables
):
    edges_df = make_staged_df(
        spark, [(n, n + 1, 1) for n in range(6)], "a", "b", "weight"
    )
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    assert values(algorithm(edges_df), "node") == list(range(7))
    assert len(list(tmp_path.glob("*/stage-*"))) == n_tables
