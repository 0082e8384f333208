"""Tag suggestions for untagged games, based on the other games their reviewers have reviewed.

A user's preference for a tag is the share of their tagged games that have it. Aggregating through these
preferences avoids generating game pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.numbers import clip, round_score
from playmill.models.network import get_user_game_edges
from playmill.operators.ranking import top_per_group
from playmill.operators.sizing import task_count_for_rows
from playmill.operators.skew import HotKeys, lookup_join
from playmill.plans.per_game import explode_tags, tag_sets
from playmill.sources.scratch import materialize, materialize_with_metrics

# Smoothing prior: a pseudo-count of users with average preferences, added to every game.
PRIOR_ACCOUNTS = 10

# Users also review games outside their preferences, which roughly halves the tag signal among a game's reviewers.
SIGNAL_GAIN = 2

# Users with more games than this are hot keys, so their preferences are aggregated across multiple tasks.
COLLECTOR_GAMES = 1000

# Each user-game edge explodes into about ten tags, or into a full preference vector if the game is untagged.
LINKS_PER_TASK = 500_000


def _build_tag_preferences(tagged_edges: DataFrame) -> DataFrame:
    """Return one row per user with ``tag`` and ``weight`` arrays, bounded by the tag vocabulary, and a ``total``."""
    weights = (
        explode_tags(tagged_edges)
        .groupBy("user_id", "tag")
        .agg(F.sum("weight").alias("weight"))
    )
    # Sorting makes equal weights adjacent, so they compress well in a shuffle.
    preferences = F.sort_array(F.collect_list(F.struct("weight", "tag"))).alias("taste")
    total = F.max(F.when(F.isnull("tag"), F.col("weight"))).alias("total")
    return (
        weights.groupBy("user_id")
        .agg(preferences, total)
        .select("user_id", "taste.tag", "taste.weight", "total")
    )


def _join_tag_preferences(
    edges: DataFrame,
    tagged_games: DataFrame,
    untagged_edges: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join each untagged game's edges to the users' tag preferences. The null tag holds the total weight.

    Popular games are down-weighted because they say little about a user's preferences.
    """
    game_weights = edges.groupBy("app_id").agg(
        (1 / F.sqrt(F.count("*"))).alias("weight")
    )
    with_null_tag = tagged_games.withColumn(
        "tags", F.array_append("tags", F.lit(None).cast("string"))
    )
    weighted_games = materialize(with_null_tag.join(game_weights, "app_id"))
    voters = untagged_edges.select("user_id").distinct()
    voter_edges = materialize(lookup_join(edges, voters, "user_id", "left_semi"))
    hot_users = materialize(
        voter_edges.groupBy("user_id").count().filter(F.col("count") > COLLECTOR_GAMES)
    )

    def get_tagged_edges(how: str) -> DataFrame:
        return lookup_join(
            lookup_join(voter_edges, hot_users, "user_id", how),
            weighted_games,
            "app_id",
            keys_from=voter_edges,
        )

    # Partition regular users' edges by user before exploding tags, so their preferences need no further shuffle.
    regular_preferences = _build_tag_preferences(
        get_tagged_edges("left_anti").repartition(num_partitions, "user_id")
    )
    joined = regular_preferences.join(
        untagged_edges.repartition(num_partitions, "user_id").hint("shuffle_hash"),
        "user_id",
    )
    return joined.unionByName(
        lookup_join(
            untagged_edges,
            materialize(_build_tag_preferences(get_tagged_edges("left_semi"))),
            "user_id",
        )
    )


def _aggregate_partial_votes(
    edge_preferences: DataFrame, untagged_edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum ``votes`` per game and tag, with salted partial sums for hot games. Arrays are exploded after the shuffle."""
    hot_keys = HotKeys(untagged_edges, ["app_id"])
    salted = (
        hot_keys.scatter(edge_preferences)
        .drop("user_id")
        .repartition(num_partitions, *hot_keys.join_columns)
    )
    exploded = salted.select(
        *hot_keys.join_columns, "total", F.inline(F.arrays_zip("tag", "weight"))
    )
    votes = F.sum(F.col("weight") / F.col("total")).alias("votes")
    return (
        exploded.groupBy(*hot_keys.join_columns, "tag")
        .agg(votes)
        .select("app_id", "tag", "votes")
    )


def suggest_tags(metadata: DataFrame, reviews: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most likely tags for each reviewed but untagged game, with the supporting ``account_count``.

    ``score`` estimates the probability that a tag applies: its overall share of games, adjusted by how far the
    reviewers' preferences deviate from the average. Candidates are the tags with a vote plus the most common tags.
    """
    edges = materialize(get_user_game_edges(reviews))
    tagged_games = tag_sets(metadata)
    untagged_edges = materialize(
        lookup_join(edges, tagged_games.select("app_id"), "app_id", "left_anti")
    )
    share = F.count("*") / max(tagged_games.count(), 1)
    tag_shares = materialize(
        explode_tags(tagged_games).groupBy("tag").agg(share.alias("share"))
    )

    default_tags = F.lit(
        [
            None,
            *(tag for tag, _ in tag_shares.orderBy(F.desc("share"), "tag").take(limit)),
        ]
    )
    untagged_games = untagged_edges.select("app_id").distinct()
    zero_votes = untagged_games.select(
        "app_id", F.explode(default_tags.cast("array<string>")), F.lit(0.0)
    )
    num_partitions = task_count_for_rows(edges, LINKS_PER_TASK)
    partial_votes, metrics = materialize_with_metrics(
        _aggregate_partial_votes(
            _join_tag_preferences(edges, tagged_games, untagged_edges, num_partitions),
            untagged_edges,
            num_partitions,
        ).union(zero_votes),
        ballots=F.sum(F.when(F.isnull("tag"), F.col("votes"))),
    )
    vote_totals = (
        partial_votes.repartition(num_partitions, "app_id")
        .groupBy("app_id", "tag")
        .agg(F.sum("votes").alias("votes"))
    )

    mean_preferences = partial_votes.groupBy("tag").agg(
        (F.sum("votes") / (metrics["ballots"] or 1)).alias("usual_taste")
    )
    voters_per_game = F.max(F.when(F.isnull("tag"), F.col("votes"))).over(
        Window.partitionBy("app_id")
    )
    vote_totals = vote_totals.withColumn(
        "account_count", voters_per_game.cast("bigint")
    )
    account_count = F.col("account_count")
    deviation = (F.col("votes") - account_count * F.col("usual_taste")) / (
        account_count + PRIOR_ACCOUNTS
    )
    scored = lookup_join(
        vote_totals,
        materialize(tag_shares.join(mean_preferences, "tag")),
        "tag",
        keys_from=partial_votes,
    ).withColumn(
        "score",
        round_score(clip(F.col("share") + SIGNAL_GAIN * deviation, 1e-6, 1.0), 9),
    )
    top_tags = top_per_group(scored, ["app_id"], [F.desc("score"), "tag"], limit)
    return top_tags.select("app_id", "place", "tag", "score", "account_count")
