"""Per-game and per-user tables used to build the marts, reports and models.

Reviews are aggregated to one row per game before any join. Partial aggregation runs before the shuffle, so even
a game with a third of all reviews does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.functions.text import is_add_on


def exclude_add_ons(games: DataFrame) -> DataFrame:
    """Filter out downloadable content and soundtracks. Listings without a title are kept."""
    return games.filter(~is_add_on("title"))


def game_ids(games: DataFrame) -> DataFrame:
    """Return the distinct non-null ``app_id`` values."""
    return games.select("app_id").dropna().distinct()


def max_per_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null key, taking the maximum of each column across duplicates."""
    return (
        df.filter(not_null(key))
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in columns))
    )


def playtime_per_game(reviews: DataFrame) -> DataFrame:
    """Compute ``avg_hours`` per game, ignoring null hours."""
    return reviews.groupBy("app_id").agg(F.avg("hours").alias("avg_hours"))


def whole_hour_playtime_per_game(reviews: DataFrame) -> DataFrame:
    """Compute ``playtime_per_game`` after rounding each review's hours to match the core layer."""
    return playtime_per_game(reviews.withColumn("hours", F.rint("hours")))


def review_counts_per_game(reviews: DataFrame) -> DataFrame:
    """Count all reviews (``review_count``) and positive reviews (``positive_count``) per game."""
    return reviews.groupBy("app_id").agg(
        F.count("*").alias("review_count"),
        F.count_if("is_recommended").alias("positive_count"),
    )


def explode_tags(metadata: DataFrame) -> DataFrame:
    """Explode ``tags`` into one ``tag`` row per element, keeping duplicate and null elements."""
    return metadata.withColumn("tag", F.explode("tags")).drop("tags")


def tag_sets(metadata: DataFrame) -> DataFrame:
    """Return each game's distinct non-null ``tags`` in byte order, dropping games that have none."""
    tagged = metadata.filter(F.array_min("tags").isNotNull())
    return tagged.select(
        "app_id",
        F.sort_array(F.array_except("tags", F.array(F.lit(None)))).alias("tags"),
    )
