"""Test graph algorithms against brute-force references and trained models on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmill.models import (
    neighbours,
    recommender,
    tag_patterns,
    tag_suggestions,
    verdicts,
)
from playmill.models import queries as models
from playmill.models.duckdb_sql import CO_RECOMMENDED_GAMES, SIMILAR_GAMES
from playmill.operators import pairs
from playmill.reports.duckdb_sql import DISTINCT_GAME_TAGS
from playmill.sources import files, scratch
from playmill.sources.dataset import Dataset
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    fetch_sql_rows,
    collect_rows,
)
from tests.datasets import write_dataset

LIKES = "SELECT user_id, app_id FROM recommendations WHERE is_recommended AND user_id NOT NULL AND app_id NOT NULL"


def group_rows(rows):
    groups = defaultdict(set)
    for key, value in rows:
        groups[key].add(value)
    return groups


def index_edges(rows):
    """Return the distinct game IDs and zero-based user and game indices for (user_id, app_id, ...) edges."""
    _, user_idx = np.unique([row[0] for row in rows], return_inverse=True)
    game_ids, game_idx = np.unique([row[1] for row in rows], return_inverse=True)
    return game_ids.tolist(), user_idx, game_idx


def build_tag_matrix(tags_by_game):
    vocabulary = sorted(set().union(*tags_by_game.values()))
    entries = [[tag in tags for tag in vocabulary] for tags in tags_by_game.values()]
    return vocabulary, np.array(entries, dtype=float).reshape(
        len(tags_by_game), len(vocabulary)
    )


def test_pagerank_matches_power_iteration(spark, any_data):
    sql = f"SELECT DISTINCT * FROM ({LIKES})"
    game_ids, user_idx, game_idx = index_edges(fetch_sql_rows(sql, any_data))
    user_degrees = np.bincount(user_idx)
    game_degrees = np.bincount(game_idx)
    scores = np.ones(len(game_ids))
    for _ in range(100):
        user_scores = 0.15 + 0.85 * np.bincount(
            user_idx, (scores / game_degrees)[game_idx]
        )
        scores = 0.15 + 0.85 * np.bincount(
            game_idx, (user_scores / user_degrees)[user_idx]
        )
    expected = zip(game_ids, game_degrees.tolist(), scores.tolist(), strict=True)
    assert_rows(models.game_pagerank(spark, any_data), expected, 1e-3)


def test_adjusted_playtime_matches_alternating_least_squares(spark, any_data):
    sql = """
    SELECT user_id, app_id, ln(1 + hours) - avg(ln(1 + hours)) OVER () FROM recommendations
    WHERE hours >= 0 AND user_id IS NOT NULL AND app_id IS NOT NULL
    """
    rows = fetch_sql_rows(sql, any_data)
    game_ids, user_idx, game_idx = index_edges(rows)
    targets = np.array([row[2] for row in rows])
    counts = np.bincount(game_idx)
    game_effects = np.zeros(len(game_ids))
    for _ in range(500):
        user_effects = np.bincount(user_idx, targets - game_effects[game_idx]) / (
            np.bincount(user_idx) + 5
        )
        game_effects = np.bincount(game_idx, targets - user_effects[user_idx]) / (
            counts + 5
        )
    expected = zip(
        game_ids, counts.tolist(), np.exp(game_effects).tolist(), strict=True
    )
    assert_rows(models.adjusted_game_playtime(spark, any_data), expected, 1e-3)


@pytest.mark.parametrize("collectors", [1, 2, 5, 70])
def test_neighbours_are_exact_with_high_degree_users(
    spark, tmp_path, monkeypatch, collectors
):
    monkeypatch.setattr(neighbours, "COLLECTOR_LIKES", 8)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 5)
    rng = random.Random(collectors)
    like_counts = [rng.randint(9, 90) for _ in range(collectors)] + [
        rng.randint(1, 6) for _ in range(150)
    ]
    reviews = [
        {"user_id": user, "app_id": game, "is_recommended": True}
        for user, like_count in enumerate(like_counts)
        for game in rng.sample(range(90), like_count)
    ]
    data = write_dataset(tmp_path, recommendations=reviews)
    assert_matches_sql(
        models.co_recommended_games(spark, data), CO_RECOMMENDED_GAMES, data
    )


@pytest.mark.parametrize("bots", [3, 200])
def test_neighbours_avoid_quadratic_work_when_bots_like_every_game(spark, bots):
    num_games = 200_000
    likes_df = spark.range(bots * num_games).selectExpr(
        f"id DIV {num_games} AS user_id", f"id % {num_games} AS app_id"
    )
    nearest_df = neighbours.find_nearest_games(likes_df)
    assert_rows(
        nearest_df.agg(F.count("*"), F.max("other_app_id"), F.min("shared_users")),
        [(10 * num_games, 10, bots)],
    )


def test_recommender_scales_linearly_for_bots_with_distinct_likes(spark):
    num_games, num_bots = 20_000, 8
    likes_df = spark.range(num_bots * num_games).selectExpr(
        f"id DIV {num_games} AS user_id", f"id % {num_games} AS app_id"
    )
    recs_df = recommender.recommend(likes_df.filter("app_id != user_id"))
    assert_rows(
        recs_df.select("user_id", "app_id"), [(bot, bot) for bot in range(num_bots)]
    )


@pytest.mark.parametrize(
    "model", [models.game_pagerank, models.review_graph_components]
)
def test_iterative_models_clean_up_intermediate_files(spark, small_data, model):
    pattern = f"{scratch.get_scratch_root(spark)}/*"
    paths_before = set(files.matching(spark, pattern))
    assert not model(spark, small_data).isEmpty()
    assert len(set(files.matching(spark, pattern)) - paths_before) <= 4


def test_similar_games_fully_expands_groups_with_identical_tags(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 7)
    tag_lists = (
        [list("abcde")] * 40
        + [list("fedcba")] * 5
        + [list("abcdefg"), list("abcd"), list("abcd"), list("vwxyz")]
    )
    random.Random(0).shuffle(tag_lists)
    data = write_dataset(tmp_path, games_metadata=enumerate(tag_lists))
    assert_matches_sql(models.similar_games_by_tags(spark, data), SIMILAR_GAMES, data)


def test_game_families_are_transitive_and_handle_many_duplicate_tag_sets(spark):
    num_copies = 300_000
    tags_expr = "CASE WHEN id < 4 THEN sequence(id, id + 9) WHEN id = 4 THEN sequence(50, 55) ELSE sequence(4, 13) END"
    metadata_df = spark.range(num_copies + 5).selectExpr(
        "id AS app_id", f"CAST({tags_expr} AS array<string>) AS tags"
    )
    families_df = (
        tag_patterns.cluster_game_families(metadata_df)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert_rows(families_df, [(0, num_copies + 4, num_copies + 4), (4, 1, 1)])


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, any_data):
    sql = LIKES + " AND {}"
    train_likes = group_rows(
        fetch_sql_rows(sql.format("date < '2023-07-01'"), any_data)
    )
    test_likes = group_rows(
        fetch_sql_rows(sql.format("date >= '2023-07-01'"), any_data)
    )
    like_counts = Counter(game for games in train_likes.values() for game in games)
    recs = defaultdict(list)
    for user, rank, game, score in sorted(
        collect_rows(models.recommend_games(spark, any_data))
    ):
        assert rank == len(recs[user]) + 1 and math.isfinite(score)
        assert game in like_counts and game not in train_likes[user]
        assert rank == 1 or score <= recs[user][-1][1]
        recs[user].append((game, score))
    assert all(
        len(dict(recs[user])) == min(10, len(like_counts) - len(games))
        for user, games in train_likes.items()
    )

    held_out = {
        user: test_likes[user] - games
        for user, games in train_likes.items()
        if test_likes[user] - games
    }
    if len(held_out) >= 1000:
        games_by_popularity = sorted(
            like_counts, key=lambda game: (-like_counts[game], game)
        )
        hits = sum(
            not games.isdisjoint(dict(recs[user])) for user, games in held_out.items()
        )
        baseline_hits = sum(
            not games.isdisjoint(
                [game for game in games_by_popularity if game not in train_likes[user]][
                    :10
                ]
            )
            for user, games in held_out.items()
        )
        assert hits > 1.2 * baseline_hits


def test_predicted_probabilities_beat_base_rate_log_loss(spark, any_data):
    predictions = collect_rows(models.predict_recommendation(spark, any_data))
    sql = """
    SELECT review_id, app_id, user_id, is_recommended FROM recommendations WHERE is_recommended NOT NULL AND date {}
    """
    assert Counter(row[:4] for row in predictions) == Counter(
        fetch_sql_rows(sql.format(">= '2023-07-01'"), any_data)
    )
    assert all(0 < row[4] < 1 for row in predictions)
    if len(predictions) >= 1000:
        labels, probabilities = np.array([row[3:] for row in predictions]).T
        base_rate = np.mean(
            [row[3] for row in fetch_sql_rows(sql.format("< '2023-07-01'"), any_data)]
        )
        loss, baseline_loss = (
            -np.log(np.where(labels, p, 1 - p)).mean()
            for p in (probabilities, base_rate)
        )
        assert loss <= 0.95 * baseline_loss


def test_held_out_labels_do_not_leak_into_predictions(spark, small_data):
    data = Dataset(spark, small_data)
    flipped_df = data.reviews.withColumn(
        "is_recommended", F.expr("is_recommended != (date >= '2023-07-01')")
    )
    predictions_df, flipped_predictions_df = (
        verdicts.predict_verdicts(
            reviews_df, data.games, data.users, "2023-07-01"
        ).drop("is_recommended")
        for reviews_df in (data.reviews, flipped_df)
    )
    assert_rows(predictions_df, collect_rows(flipped_predictions_df))


def test_tag_effects_match_normal_equations(spark, any_data):
    sql = "SELECT app_id, ln(1 + avg(hours)) FROM recommendations WHERE hours >= 0 GROUP BY app_id"
    target_by_game = dict(fetch_sql_rows(sql, any_data))
    tags_by_game = group_rows(
        row
        for row in fetch_sql_rows(DISTINCT_GAME_TAGS, any_data)
        if row[0] in target_by_game
    )
    vocabulary, tag_matrix = build_tag_matrix(tags_by_game)
    centred = tag_matrix - tag_matrix.sum(axis=0) / max(len(tag_matrix), 1)
    targets = np.array([target_by_game[game] for game in tags_by_game])
    weights = np.linalg.solve(
        centred.T @ centred + 10 * np.eye(len(vocabulary)), centred.T @ targets
    )
    expected = zip(
        vocabulary,
        tag_matrix.sum(axis=0).astype(int).tolist(),
        np.exp(weights).tolist(),
        strict=True,
    )
    assert_rows(models.tag_playtime_regression(spark, any_data), expected, 1e-6)


@pytest.mark.parametrize("dataset", ["small_data", "medium_data", "awkward_data"])
def test_clusters_are_compact_and_centroid_distances_are_exact(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    tags_by_game = group_rows(sorted(fetch_sql_rows(DISTINCT_GAME_TAGS, data)))
    _, tag_matrix = build_tag_matrix(tags_by_game)
    vectors = tag_matrix / np.linalg.norm(tag_matrix, axis=1, keepdims=True)
    games, clusters, distances = zip(
        *sorted(collect_rows(models.cluster_games_by_tags(spark, data))), strict=True
    )
    assert list(games) == list(tags_by_game) and set(clusters) <= set(range(12))

    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroids = [
        vectors[assignments == index].mean(axis=0) for index in range(len(cluster_ids))
    ]
    squared_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        squared_distances[assignments, np.arange(len(games))], abs=1e-9
    )
    assert np.mean(distances <= squared_distances.min(axis=0) + 1e-9) >= 0.95
    assert sum(distances) <= 0.93 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "lists",
    [[], [["a"]], [list("abcdef")], [["a", "b"], ["b", None, "a"], ["c"], [None], []]],
)
def test_clustering_handles_fewer_tag_sets_than_clusters(spark, tmp_path, lists):
    clustered_df = models.cluster_games_by_tags(
        spark, write_dataset(tmp_path, games_metadata=enumerate(lists))
    )
    assert_rows(
        clustered_df.drop("cluster_id"),
        [(game, 0.0) for game, tags in enumerate(lists) if any(tags)],
    )


def test_tag_suggestions_beat_frequency_baseline_on_held_out_games(spark, medium_data):
    tags_by_game = group_rows(sorted(fetch_sql_rows(DISTINCT_GAME_TAGS, medium_data)))
    held_out = set(random.Random(0).sample(list(tags_by_game), 150))
    data = Dataset(spark, medium_data)
    suggestions = collect_rows(
        tag_suggestions.suggest_tags(
            data.metadata.filter(~F.col("app_id").isin(held_out)), data.reviews
        )
    )
    assert not {game for game, *_ in suggestions} & (set(tags_by_game) - held_out)
    predicted_tags = group_rows(
        (game, tag) for game, _, tag, *_ in suggestions if game in held_out
    )
    top_tags = {
        tag
        for tag, _ in Counter(
            tag for tags in tags_by_game.values() for tag in tags
        ).most_common(5)
    }
    assert len(predicted_tags) > 100
    hits = sum(len(tags & tags_by_game[game]) for game, tags in predicted_tags.items())
    assert hits > 1.2 * sum(
        len(top_tags & tags_by_game[game]) for game in predicted_tags
    )


def test_suggestions_are_for_untagged_games_only(spark, any_data):
    tagged_games = {game for game, _ in fetch_sql_rows(DISTINCT_GAME_TAGS, any_data)}
    for game, rank, tag, score, account_count in collect_rows(
        models.suggest_missing_tags(spark, any_data)
    ):
        assert game is not None and game not in tagged_games and tag is not None
        assert 1 <= rank <= 5 and 0 < score <= 1 and account_count >= 0
