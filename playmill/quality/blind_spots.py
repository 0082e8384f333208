"""Checks for issues hidden in the marts: unbanded prices, tag spelling variants and the impact of dirty rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.bands import PRICE_BANDS, price_band
from playmill.plans.marts import hours_mart
from playmill.plans.per_game import (
    playtime_per_game,
    review_counts_per_game,
    explode_tags,
    exclude_add_ons,
)


def unbanded_prices(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the reviewed games and their reviews in the price mart's null band, grouped by ``reason``."""
    price = F.col("price_final")
    reason = (
        F.when(price.isNull(), "no_price")
        .when(price == 0, "free")
        .when(price < PRICE_BANDS[0].low, "below_bands")
        .when(price > PRICE_BANDS[-1].high, "above_bands")
        .otherwise("between_bands")
    )
    unbanded = exclude_add_ons(games).filter(price_band("price_final").isNull())
    return (
        unbanded.select("app_id", reason.alias("reason"))
        .distinct()
        .join(review_counts_per_game(reviews), "app_id")
        .groupBy("reason")
        .agg(
            F.count("*").alias("game_count"),
            F.sum("review_count").alias("review_count"),
        )
    )


def tag_spelling_variants(metadata: DataFrame) -> DataFrame:
    """Return tag mart rows that are spelling variants of a tag's most frequent form, ``usual_tag``.

    Matching ignores case, padding, Unicode normalization form and invisible characters, but is accent-sensitive.
    """
    counts = explode_tags(metadata).groupBy("tag").agg(F.count("*").alias("game_count"))
    window = Window.partitionBy(F.collate(F.trim("tag"), "UNICODE_CI")).orderBy(
        F.desc("game_count"), "tag"
    )
    canonical_cols = {
        "usual_tag": F.first("tag").over(window),
        "usual_game_count": F.first("game_count").over(window),
    }
    return counts.withColumns(canonical_cols).filter(F.col("tag") != F.col("usual_tag"))


def cleaning_effect_on_hours(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare the hours mart before and after dropping incomplete and duplicate game and review rows.

    ``cleaned_hours`` is null for a ``positive_ratio`` that has no complete game row.
    """
    games = exclude_add_ons(games)
    baseline = hours_mart(games, playtime_per_game(reviews))
    cleaned = hours_mart(
        games.dropna().distinct(), playtime_per_game(reviews.dropna().distinct())
    )
    joined = baseline.join(
        cleaned.withColumnRenamed("avg_hours", "cleaned_hours"),
        "positive_ratio",
        "left",
    )
    return joined.withColumn("change", F.col("cleaned_hours") - F.col("avg_hours"))
