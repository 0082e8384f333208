"""Test the solvers on the account-game graph when values are too large to broadcast."""

from __future__ import annotations

import random

import numpy as np

from playmill.models import network
from playmill.operators import bipartite
from tests.comparing import assert_rows
from tests.datasets import create_df
from tests.measuring import measured

NUM_ACCOUNTS = 4000


def test_pagerank_iterations_do_not_shuffle_per_account_rows(spark, no_broadcast):
    rng = random.Random(0)
    reviews = [
        (user, game, True)
        for user in range(NUM_ACCOUNTS)
        for game in rng.sample(range(3 + user % 20), 3)
    ]
    user_idx, game_idx, _ = np.array(reviews).T
    game_degrees = np.bincount(game_idx)
    scores = np.ones(len(game_degrees))
    for _ in range(100):
        user_scores = 0.15 + 0.85 * np.bincount(
            user_idx, (scores / game_degrees)[game_idx]
        )
        scores = 0.15 + 0.85 * np.bincount(game_idx, user_scores[user_idx] / 3)
    with measured(spark) as metrics:
        ranks_df = network.rank_games(
            create_df(
                spark, "user_id long, app_id long, is_recommended boolean", reviews
            )
        )
    assert_rows(
        ranks_df,
        zip(
            range(len(game_degrees)),
            game_degrees.tolist(),
            scores.tolist(),
            strict=True,
        ),
        1e-3,
    )
    assert sum(row_count >= NUM_ACCOUNTS for row_count in metrics.shuffled) <= 2


def test_playtime_factors_are_exact_with_few_shuffles_when_skewed_account_is_split(
    spark, no_broadcast, configure
):
    configure("spark.sql.shuffle.partitions", "16")
    rng = random.Random(0)
    edges = [
        (user, rng.randrange(20)) for user in range(NUM_ACCOUNTS) for _ in range(2)
    ]
    edges += [(NUM_ACCOUNTS, game) for game in range(1500)]
    reviews = [
        (user, game, rng.random() * (1 + game % 7 + user % 3)) for user, game in edges
    ]
    user_idx, game_idx = np.array(edges).T
    targets = np.log1p([hours for *_, hours in reviews])
    targets = targets - targets.mean()
    counts = np.bincount(game_idx)
    game_effects = np.zeros(1500)
    for _ in range(500):
        user_effects = np.bincount(user_idx, targets - game_effects[game_idx]) / (
            np.bincount(user_idx) + 5
        )
        game_effects = np.bincount(game_idx, targets - user_effects[user_idx]) / (
            counts + 5
        )
    with measured(spark) as metrics:
        factors_df = network.playtime_factors(
            create_df(spark, "user_id long, app_id long, hours double", reviews)
        )
    assert_rows(
        factors_df,
        zip(range(1500), counts.tolist(), np.exp(game_effects).tolist(), strict=True),
        1e-3,
    )
    assert sum(row_count >= NUM_ACCOUNTS for row_count in metrics.shuffled) <= 2


def test_playtime_factors_shuffle_reviews_once_and_scale_linearly(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(bipartite, "BLOCK_EDGES", 500)
    rng = random.Random(0)
    size = 500 * spark.sparkContext.defaultParallelism
    base_reviews = [(i // 2, rng.randrange(20), rng.random() * 50) for i in range(size)]
    shuffled_rows = {}
    for scale in (1, 6):
        reviews = [
            (user + n * size, game + n * 20, hours)
            for n in range(scale)
            for user, game, hours in base_reviews
        ]
        with measured(spark) as metrics:
            network.playtime_factors(
                create_df(spark, "user_id long, app_id long, hours double", reviews)
            )
        shuffled_rows[scale] = metrics.shuffled
    assert sum(shuffled_rows[6]) <= 6.2 * sum(shuffled_rows[1])
    assert sum(row_count >= 3 * size for row_count in shuffled_rows[6]) == 1


def test_playtime_factors_count_duplicate_edges_across_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(bipartite, "BLOCK_EDGES", 150)
    rng = random.Random(0)
    edges = [
        (user, rng.randrange(30)) for user in range(2, 600) for _ in range(1 + user % 4)
    ]
    edges += [(0, game % 30) for game in range(1500)] + [(1, 7)] * 1500
    reviews = [
        (user, game, rng.random() * (1 + game % 7 + user % 3)) for user, game in edges
    ]
    targets = np.log1p([hours for *_, hours in reviews])
    matrix, rhs = 5.0 * np.eye(630), np.zeros(630)
    for (user, game), target in zip(edges, targets - targets.mean(), strict=True):
        matrix[np.ix_([game, 30 + user], [game, 30 + user])] += 1
        rhs[[game, 30 + user]] += target
    counts = np.bincount([game for _, game in edges])
    game_effects = np.linalg.solve(matrix, rhs)[:30]
    factors_df = network.playtime_factors(
        create_df(spark, "user_id long, app_id long, hours double", reviews)
    )
    assert factors_df.dtypes == [
        ("app_id", "bigint"),
        ("review_count", "bigint"),
        ("playtime_factor", "double"),
    ]
    assert_rows(
        factors_df,
        zip(range(30), counts.tolist(), np.exp(game_effects).tolist(), strict=True),
        1e-3,
    )
