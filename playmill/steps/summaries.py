"""Joins and aggregations used to build the three marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.plans import marts, per_game
from playmill.sources.dataset import Dataset
from playmill.steps.rows import retained_games, retained_ids


def _review_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return per_game.review_counts_per_game(Dataset(spark, sf_dir).reviews)


def _price_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    return marts.price_mart(
        retained_games(spark, sf_dir), _review_counts(spark, sf_dir)
    )


def game_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average hours played for each reviewed game."""
    return per_game.playtime_per_game(Dataset(spark, sf_dir).reviews)


def retained_game_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average hours played for each retained game, or null if it has no reviews."""
    return retained_ids(spark, sf_dir).join(
        game_playtime(spark, sf_dir), "app_id", "left"
    )


def zero_filled_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each retained listing's playtime as used by the hours mart, defaulting to 0 if it has no reviews."""
    return marts.listing_playtime(
        retained_games(spark, sf_dir), game_playtime(spark, sf_dir)
    )


def playtime_per_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the zero-filled playtime by positive review ratio, without writing the result."""
    return marts.hours_mart(retained_games(spark, sf_dir), game_playtime(spark, sf_dir))


def hours_mart_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five hours mart rows that are logged with the coefficient."""
    return marts.preview(playtime_per_rating(spark, sf_dir))


def reviews_per_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews per game."""
    return _review_counts(spark, sf_dir).select("app_id", "review_count")


def positive_reviews_per_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count positive reviews per game, ignoring null ``is_recommended`` values."""
    return _review_counts(spark, sf_dir).select("app_id", "positive_count")


def listing_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each retained game's review weight per price band, i.e. its row count in a self-join of the listings."""
    return marts.listing_pairs(retained_games(spark, sf_dir))


def reviewed_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join listing weights to review counts, dropping unreviewed games and reviews of unlisted games."""
    return listing_weights(spark, sf_dir).join(_review_counts(spark, sf_dir), "app_id")


def games_per_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct reviewed games per price band."""
    return _price_mart(spark, sf_dir).select("price_category", "game_count")


def reviews_per_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and positive reviews per price band."""
    return _price_mart(spark, sf_dir).drop("game_count")


def ordered_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price mart sorted by price band, with unbanded prices last."""
    return marts.sort_by_price_band(_price_mart(spark, sf_dir))


def game_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the tag lists into one row per element."""
    return per_game.explode_tags(Dataset(spark, sf_dir).metadata)


def playtime_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average playtime per tag from unrounded hours, ignoring games without playtime."""
    return marts.tags_mart(
        Dataset(spark, sf_dir).metadata, game_playtime(spark, sf_dir)
    ).drop("game_count")


def games_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each tag, including duplicates within a tag list."""
    return marts.tags_mart(
        Dataset(spark, sf_dir).metadata, game_playtime(spark, sf_dir)
    ).drop("avg_hours")
