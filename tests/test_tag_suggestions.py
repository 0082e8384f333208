"""Test tag suggestions against a brute-force reference, simulating lookups too large to broadcast."""

from __future__ import annotations

import random

import numpy as np

from playmill.models import tag_suggestions
from playmill.schemas import METADATA
from tests.comparing import assert_rows
from tests.datasets import create_df
from tests.measuring import measured


def test_aggregates_tag_preferences_without_shuffling_a_row_per_tag(
    spark, no_broadcast
):
    rng = random.Random(0)
    tag_names = [f"tag {index:02}" for index in range(40)]
    untagged_games = range(10)
    has_tag = np.zeros((1100, len(tag_names)))
    reviewed = np.zeros((302, 1100))
    for game in range(len(untagged_games), len(has_tag)):
        has_tag[game, rng.sample(range(len(tag_names)), 8)] = 1
    for user in range(300):
        reviewed[user, rng.sample(range(50), 10)] = 1
    # One user reviews every game; another reviews only an untagged game.
    reviewed[300], reviewed[301, 0] = 1, 1

    weights = (reviewed * has_tag.any(axis=1) / np.sqrt(reviewed.sum(axis=0)))[:301]
    reviewer_mask = reviewed[:301, untagged_games].T
    preference_sums = reviewer_mask @ (
        weights @ has_tag / weights.sum(axis=1, keepdims=True)
    )
    reviewer_counts = reviewer_mask.sum(axis=1)
    mean_preferences = preference_sums.sum(axis=0) / reviewer_counts.sum()
    tag_priors = has_tag[len(untagged_games) :].mean(axis=0)
    expected = []
    for game in untagged_games:
        smoothed_residuals = (
            preference_sums[game] - reviewer_counts[game] * mean_preferences
        ) / (reviewer_counts[game] + tag_suggestions.PRIOR_ACCOUNTS)
        top_tags = sorted(
            zip(
                (
                    tag_priors + tag_suggestions.SIGNAL_GAIN * smoothed_residuals
                ).tolist(),
                tag_names,
                strict=True,
            )
        )[:-6:-1]
        expected += [
            (game, rank, tag, score, int(reviewer_counts[game]))
            for rank, (score, tag) in enumerate(top_tags, 1)
        ]

    metadata_rows = [
        (game, [tag_names[tag] for tag in np.flatnonzero(tags)])
        for game, tags in enumerate(has_tag)
    ]
    user_game_pairs = [tuple(pair) for pair in np.argwhere(reviewed).tolist()]
    metadata_df = create_df(spark, METADATA, metadata_rows)
    reviews_df = create_df(spark, "user_id long, app_id long", user_game_pairs)
    with measured(spark) as metrics:
        assert_rows(tag_suggestions.suggest_tags(metadata_df, reviews_df), expected)
    assert max(metrics.shuffled) <= len(user_game_pairs)
