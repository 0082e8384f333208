"""Test the recommender against a brute-force reference when lookups are too large to broadcast."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from playmill.models import recommender
from tests.comparing import assert_rows
from tests.datasets import create_df
from tests.measuring import measured


def get_top_k(scores, k):
    return sorted(scores.items(), key=lambda entry: (-round(entry[1], 12), entry[0]))[
        :k
    ]


def test_candidate_scores_are_summed_without_shuffle(spark, no_broadcast):
    rng = random.Random(0)
    likes_by_user = [rng.sample(range(50), 8) for _ in range(1500)]
    like_counts = Counter(game for games in likes_by_user for game in games)
    cooccurrences = defaultdict(Counter)
    for games in likes_by_user:
        for game in games:
            cooccurrences[game].update(set(games) - {game})
    neighbours = {game: get_top_k(counts, 10) for game, counts in cooccurrences.items()}
    expected = []
    for user, games in enumerate(likes_by_user):
        scores = Counter()
        for game in games:
            smoothed_count = like_counts[game] + recommender.SHRINKAGE
            scores.update(
                {
                    other: count / smoothed_count
                    for other, count in neighbours[game]
                    if other not in games
                }
            )
        expected += [
            (user, rank, *entry) for rank, entry in enumerate(get_top_k(scores, 10), 1)
        ]

    likes = [(user, game) for user, games in enumerate(likes_by_user) for game in games]
    with measured(spark) as metrics:
        assert_rows(
            recommender.recommend(create_df(spark, "user_id long, app_id long", likes)),
            expected,
        )
    assert max(metrics.shuffled) <= len(likes)
