"""Analytics on the bipartite user-game graph formed by reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.operators.bipartite import solve_for_items
from playmill.operators.components import connected_components
from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.sources.scratch import free, materialize

# Guaranteed upper bound on the relative error of PageRank scores and playtime factors.
TOLERANCE = 5e-4


def get_user_game_edges(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null (``user_id``, ``app_id``) pairs in the reviews."""
    return (
        reviews.filter(not_null("user_id", "app_id"))
        .select("user_id", "app_id")
        .distinct()
    )


def get_positive_edges(reviews: DataFrame) -> DataFrame:
    """Return the edges where the user recommends the game."""
    return get_user_game_edges(reviews.filter("is_recommended"))


def rank_games(reviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each game's PageRank ``score`` on the undirected likes graph; scores average 1 over users and games."""
    positive_edges = materialize(get_positive_edges(reviews))
    edges = positive_edges.toDF("user", "item").withColumns(
        {"weight": F.lit(1), "target": F.lit(0.0)}
    )
    try:
        # Solve for score per edge, which makes the linear system symmetric.
        games = solve_for_items(
            edges,
            coupling=damping,
            constant=1 - damping,
            tolerance=TOLERANCE,
            relative=True,
        )
    finally:
        free(positive_edges)
    return games.select("item", "degree", F.col("degree") * F.col("solution")).toDF(
        "app_id", "fan_count", "score"
    )


def playtime_factors(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each game's playtime relative to the average, controlling for per-user effects.

    Fits a ridge regression of log playtime with one effect per game and one per user.
    """
    valid_reviews = reviews.filter(not_null("user_id", "app_id")).filter(
        F.col("hours") >= 0
    )
    (mean_log_hours,) = valid_reviews.agg(F.avg(F.log1p("hours"))).first()
    target = F.log1p("hours") - (mean_log_hours or 0.0)
    edges = valid_reviews.select("user_id", "app_id", F.lit(1), target).toDF(
        "user", "item", "weight", "target"
    )
    games = solve_for_items(edges, coupling=-1.0, penalty=penalty, tolerance=TOLERANCE)
    return games.select("item", "degree", F.exp("solution")).toDF(
        "app_id", "review_count", "playtime_factor"
    )


def game_components(reviews: DataFrame) -> DataFrame:
    """Return each reviewed game's connected component, identified by its lowest game id, with game and user counts.

    Each user node is contracted into the user's lowest-id game, which gets an edge to each of their other games.
    The result is a game-only graph with no more edges than the bipartite graph.
    """
    user_games = reviews.filter(not_null("user_id", "app_id")).select(
        "user_id", "app_id"
    )
    min_game_per_user = materialize(
        user_games.groupBy("user_id").agg(F.min("app_id").alias("home"))
    )
    edges = lookup_join(user_games, min_game_per_user, "user_id").select(
        "home", "app_id"
    )
    labels = connected_components(edges.toDF("first", "second"))
    members = user_games.select("app_id", F.lit(0).alias("users")).union(
        min_game_per_user.select("home", F.lit(1))
    )
    games = materialize(
        members.groupBy("app_id")
        .agg(F.sum("users").alias("users"))
        .join(labels.withColumnRenamed("node", "app_id"), "app_id", "left")
        .withColumn("label", F.coalesce("label", "app_id"))
    )
    components = games.groupBy("label").agg(
        F.min("app_id").alias("component_id"),
        F.count("*").alias("game_count"),
        F.sum("users").alias("user_count"),
    )
    return lookup_join(
        games.select("app_id", "label"), materialize_unless_small(components), "label"
    ).drop("label")
