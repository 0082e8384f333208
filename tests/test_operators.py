"""Test generic operators against brute-force references, lowering thresholds to exercise large-data code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmill.operators import pairs, ranking, similarity
from playmill.operators.bipartite import solve_for_items
from playmill.operators.components import connected_components
from playmill.operators.correlation import pearson, spearman
from playmill.operators.similarity import find_similar_sets
from playmill.operators.skew import HotKeys, explode_range, lookup_join
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MAX_BIGINT, create_df

TIED_VALUES = (
    st.none()
    | st.sampled_from([-0.0, 0.0, 1.0])
    | st.floats(allow_nan=False, allow_infinity=False)
)


@pytest.fixture(params=[5, ranking.SLICE_ROWS], ids=["sliced", "whole"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_ROWS", request.param)


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@given(values=st.lists(TIED_VALUES, min_size=40, max_size=80))
def test_average_ranks_match_pandas(spark, either_way, values):
    ranked_df = ranking.with_average_rank(
        create_df(spark, "id int, value double", enumerate(values)), "value", "rank"
    )
    expected = pd.Series(values, dtype=float).rank().replace(np.nan, None)
    assert_rows(ranked_df.select("id", "rank"), expected.items())


def test_percentiles_match_numpy(spark, either_way):
    rng = random.Random(1)
    groups = {
        None: [3.0],
        1: [1.0, 2.0],
        2: [7.0] * 9,
        3: [round(rng.gauss(0, 9), 1) for _ in range(400)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"lowest": 0.0, "quartile": 0.25, "high": 0.95, "highest": 1.0}
    assert_rows(
        ranking.exact_percentiles(
            create_df(spark, "key int, value double", rows), "value", ["key"], quantiles
        ),
        [
            (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 0.0, None)),
        ([(1, 1.0)], (1, 0.0, None)),
        ([(1, 3.0), (2, 2.0), (None, 1.0)], (3, 4.0, 0.0)),
        ([(10, 0.0), (30, 0.0), (50, 1.5), (70, 6.0), (90, 2.5)], (5, 2.5, 0.875)),
        ([(MAX_BIGINT - step, float(step)) for step in range(9)], (9, 240.0, -1.0)),
    ],
)
def test_spearman_uses_rank_difference_formula(spark, either_way, rows, expected):
    assert_rows(
        spearman(create_df(spark, "a bigint, b double", rows), "a", "b"), [expected]
    )


def test_spearman_avoids_n_cubed_overflow(spark):
    group_size = 1_500_000
    df = spark.range(2 * group_size).selectExpr(
        f"id DIV {group_size} AS a", f"-(id DIV {group_size}) AS b"
    )
    assert_rows(spearman(df, "a", "b"), [(2 * group_size, 2.0 * group_size**3, -0.5)])


def test_pearson_is_null_for_constant_column_with_rounding_error(spark):
    df = create_df(spark, "x int, y double", [(1, 0.3), (2, 0.1 + 0.2)])
    assert_rows(df.agg(pearson("x", "y")), [(None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, no_broadcast, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 99 ELSE id % 50 END"
    )
    facts_df = spark.range(6000).selectExpr(f"int({key_expr}) AS key")
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (3, "c"), (None, "d")]
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, no_broadcast, configure, hot_key
):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(40_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(40_000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup_join(facts_df, lookup_df, "key", "left")) < 0.25


def test_salt_count_is_proportional_to_hot_key_frequency(spark, configure):
    num_partitions, num_warm_keys = 8000, 1500
    configure("spark.sql.shuffle.partitions", str(num_partitions))
    facts_df = spark.range(9_000_000, numPartitions=4).selectExpr(
        f"IF(id % 3 = 0, -1, id DIV 3 % {num_warm_keys}) AS key"
    )
    lookup_df = spark.range(-1, 9000).toDF("key")
    salts = Counter(
        key for key, _ in collect_rows(HotKeys(facts_df, ["key"]).replicate(lookup_df))
    )
    assert salts.total() - len(salts) <= 8 * num_partitions
    assert (
        salts[-1] > num_partitions
        and all(1 < salts[key] <= 32 for key in range(num_warm_keys))
        and salts[num_warm_keys] == 1
    )


def test_explode_range_is_complete_and_spread_across_partitions(spark):
    exploded_df = explode_range(
        create_df(spark, "size int", [(0,), (None,), (2,), (300_001,)]),
        F.col("size"),
        "number",
    )
    stats_df = exploded_df.groupBy("size").agg(
        F.count_distinct("number"), F.count("*"), F.min("number"), F.max("number")
    )
    assert_rows(stats_df, [(2, 2, 2, 1, 2), (300_001, 300_001, 300_001, 1, 300_001)])
    assert largest_task_share(exploded_df) < 0.34


def test_tiled_pairs_emits_each_pair_once_and_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 6)
    groups = {1: range(60), 2: [3, 1], 3: [5], 4: range(50, 57)}
    df = create_df(
        spark,
        "key int, member int",
        [(key, member) for key, members in groups.items() for member in members],
    )
    pairs_df = pairs.tiled_pairs(df, "key", "member")
    assert_rows(
        pairs_df,
        [
            pair
            for members in groups.values()
            for pair in combinations(sorted(members), 2)
        ],
    )
    assert largest_task_share(pairs_df) < 0.34


def test_tiled_join_splits_key_skewed_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 6)
    left_df = spark.range(120).selectExpr(
        "greatest(id - 60, 0) DIV 10 AS key", "id AS one"
    )
    right_df = spark.range(70).selectExpr(
        "nullif(greatest(id - 60, 0), 3) AS key", "id AS other"
    )
    joined_df = pairs.tiled_join(left_df, right_df, "key")
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
    assert largest_task_share(joined_df) < 0.34


def test_similar_sets_avoids_quadratic_work_when_only_frequent_tokens_overlap(spark):
    num_variants = 150_000
    unique_tokens = "IF(id = 0, array(), array(2 * id, 2 * id + 1))"
    sets_df = spark.range(num_variants + 1).selectExpr(
        "id AS set_id", f"concat(sequence(-11, -1), {unique_tokens}) AS tokens"
    )
    assert_rows(
        find_similar_sets(sets_df, Fraction(4, 5)).groupBy("first_id").count(),
        [(0, num_variants)],
    )


@pytest.mark.parametrize(
    ("threshold", "widest"),
    [(Fraction(4, 5), 4), (Fraction(4, 5), 8), (Fraction(2, 3), 4)],
)
def test_similar_sets_matches_brute_force_jaccard_across_set_sizes(
    spark, monkeypatch, threshold, widest
):
    monkeypatch.setattr(similarity, "_widest_for", lambda set_count: widest)
    rng, sets = random.Random(2), []
    for size in (1, 2, 4, 5, 6, 10, 18, 22, 25, 33, 46, 50, 115, 155, 165):
        base_tokens = rng.sample(range(260), size + size // 4 + 1)
        sets += [set(base_tokens[:size]), set(base_tokens[: size + size // 4])]
        sets += [
            set(rng.sample(base_tokens, rng.randint(size, len(base_tokens))))
            for _ in range(8)
        ]
    sets_df = create_df(
        spark,
        "set_id int, tokens array<int>",
        [(key, list(tokens)) for key, tokens in enumerate(sets)],
    )
    scores = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    }
    assert_rows(
        find_similar_sets(sets_df, threshold),
        [(*pair, float(score)) for pair, score in scores.items() if score >= threshold],
    )


@pytest.mark.parametrize("edges_per_batch", ["2", "10000"])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    path_nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((MAX_BIGINT, leaf) for leaf in range(1000, 1200)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-7, -7)]
    components = defaultdict(set)
    for node, label in collect_rows(
        connected_components(create_df(spark, "first long, second long", edges))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        {-1, -2, -3},
        {MAX_BIGINT, *range(1000, 1200)},
        set(path_nodes),
    ]
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_solver_is_within_tolerance_on_skewed_graph(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, size = random.Random(5), 600
    edges = {(0, item) for item in range(size)} | {(user, 0) for user in range(size)}
    edges |= {(rng.randrange(size), rng.randrange(size)) for _ in range(size)}
    weighted_edges = [
        (user, item, rng.choice([1, 1, 1, 9]), rng.gauss(0, 2))
        for user, item in sorted(edges)
    ]
    matrix = 5.0 * np.eye(2 * size)
    rhs = np.zeros(2 * size)
    for user, item, weight, target in weighted_edges:
        matrix[np.ix_([item, size + user], [item, size + user])] += weight
        rhs[[item, size + user]] += target
    expected = np.linalg.solve(matrix, rhs)
    edges_df = create_df(
        spark, "user int, item int, weight int, target double", weighted_edges
    )
    actual = collect_rows(
        solve_for_items(edges_df, coupling=-1.0, penalty=5.0, tolerance=1e-4)
    )
    assert len(actual) == size
    assert max(abs(solution - expected[item]) for item, _, solution in actual) <= 1e-4
