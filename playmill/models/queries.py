"""Entry points that run the graph analytics and ML models on a dataset folder with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.models import (
    genres,
    neighbours,
    network,
    recommender,
    tag_patterns,
    tag_suggestions,
    verdicts,
)
from playmill.sources.dataset import Dataset

# Train/test cutoff: reviews on or after this date are held out for evaluation.
LEARN_BEFORE = "2023-07-01"


def co_recommended_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each game, return the ten games most often recommended by the same users."""
    return neighbours.co_recommended_games(Dataset(spark, sf_dir).reviews)


def game_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each game's PageRank in the graph of users and the games they recommend."""
    return network.rank_games(Dataset(spark, sf_dir).reviews)


def adjusted_game_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each game's relative playtime, controlling for per-user effects."""
    return network.playtime_factors(Dataset(spark, sf_dir).reviews)


def review_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the user-game review graph."""
    return network.game_components(Dataset(spark, sf_dir).reviews)


def recommend_games(
    spark: SparkSession, sf_dir: str, learn_before: str = LEARN_BEFORE
) -> DataFrame:
    """Recommend ten new games per user, training on positive reviews written before ``learn_before``."""
    reviews = Dataset(spark, sf_dir).reviews.filter(
        F.col("date") < F.lit(learn_before).cast("timestamp_ntz")
    )
    return recommender.recommend(network.get_positive_edges(reviews))


def predict_recommendation(
    spark: SparkSession, sf_dir: str, learn_before: str = LEARN_BEFORE
) -> DataFrame:
    """Predict the probability that each held-out review is positive from playtime, vote, game and user features."""
    dataset = Dataset(spark, sf_dir)
    return verdicts.predict_verdicts(
        dataset.reviews, dataset.games, dataset.users, learn_before
    )


def tag_playtime_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each tag's effect on playtime, controlling for co-occurring tags."""
    dataset = Dataset(spark, sf_dir)
    return genres.tag_effects(dataset.metadata, dataset.reviews)


def cluster_games_by_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster games into twelve genres based on their tags."""
    return genres.cluster_games(Dataset(spark, sf_dir).metadata)


def frequent_tag_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from the games' tags."""
    return tag_patterns.find_frequent_tag_sets(Dataset(spark, sf_dir).metadata)


def similar_games_by_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of games with near-identical tags, such as sequels and add-ons that the title filter misses."""
    return tag_patterns.find_similar_games(Dataset(spark, sf_dir).metadata)


def game_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster games with near-identical tags into families, returning one row per game regardless of family size."""
    return tag_patterns.cluster_game_families(Dataset(spark, sf_dir).metadata)


def suggest_missing_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest five tags for each reviewed game that is excluded from the tag mart because it has no tags."""
    dataset = Dataset(spark, sf_dir)
    return tag_suggestions.suggest_tags(dataset.metadata, dataset.reviews)
