"""Denormalized review fact table for ad-hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.skew import lookup_join
from playmill.plans.per_game import max_per_id

REVIEW_FACTS = "review_facts"

_REVIEW_COLUMNS = ("review_id", "app_id", "user_id", "date", "is_recommended", "hours")


def build_review_facts(
    reviews: DataFrame, games: DataFrame, users: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return one row per review, enriched with the game's price, rating and tag count and the user's library size.

    Listings and tag counts are aggregated to one row per game first, so the reviews are joined only twice.
    """
    listings = games.select("app_id", "price_final", "positive_ratio")
    tag_counts = metadata.select("app_id", F.size("tags").alias("tag_count"))
    game_attributes = listings.unionByName(tag_counts, allowMissingColumns=True)
    game_dim = max_per_id(
        game_attributes, "app_id", "price_final", "positive_ratio", "tag_count"
    )
    facts = lookup_join(reviews.select(*_REVIEW_COLUMNS), game_dim, "app_id", "left")
    facts = lookup_join(
        facts,
        max_per_id(users, "user_id", "products"),
        "user_id",
        "left",
        keys_from=reviews,
    )
    attribute_cols = ("price_final", "positive_ratio", "products", "tag_count")
    return facts.select(*_REVIEW_COLUMNS, *attribute_cols).fillna({"tag_count": 0})
