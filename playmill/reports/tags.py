"""Reports on tags. Each game's tags are deduplicated by exact match, and null tags are dropped.

Reviews are aggregated per game before the tag arrays are exploded, which avoids duplicating reviews per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.bands import price_band
from playmill.functions.nulls import not_null
from playmill.functions.numbers import round_mean_for_ranking
from playmill.functions.temporal import month_start
from playmill.operators.ranking import top_per_group
from playmill.plans.per_game import (
    max_per_id,
    playtime_per_game,
    review_counts_per_game,
    explode_tags,
    tag_sets,
)
from playmill.reports.measures import pooled_measures, review_totals


def top_games_per_tag(
    metadata: DataFrame, reviews: DataFrame, limit: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return each tag's top games by average playtime, requiring ``min_reviews`` reviews with non-null hours."""
    eligible_games = (
        reviews.groupBy("app_id")
        .agg(F.count("hours").alias("review_count"), F.avg("hours").alias("avg_hours"))
        .filter(F.col("review_count") >= min_reviews)
    )
    game_tags = explode_tags(tag_sets(metadata).join(eligible_games, "app_id"))
    top_games = top_per_group(
        game_tags,
        ["tag"],
        [round_mean_for_ranking("avg_hours").desc(), "app_id"],
        limit,
    )
    return top_games.select("tag", "place", "app_id", "review_count", "avg_hours")


def price_tag_cube(
    games: DataFrame, metadata: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count reviewed games, reviews and positive reviews by price band and tag. ``level`` identifies subtotals."""
    per_game = (
        max_per_id(games, "app_id", "price_final")
        .withColumn("price_category", price_band("price_final"))
        .join(review_counts_per_game(reviews), "app_id")
        .join(tag_sets(metadata), "app_id", "left")
    )
    # A rollup over tags would count a game once per tag, so add one null-tag row per game for the subtotals.
    null_tag = F.array(F.lit(None).cast("string"))
    game_tags = per_game.withColumn(
        "tag", F.explode(F.coalesce(F.concat("tags", null_tag), null_tag))
    )
    by_band = F.grouping("price_category") == 0
    by_tag = F.col("tag").isNotNull()
    level = (
        F.when(by_band & by_tag, "band_tag")
        .when(by_band, "band")
        .when(by_tag, "tag")
        .otherwise("all")
    )
    return (
        game_tags.groupingSets(
            [["price_category", "tag"], ["tag"]], "price_category", "tag"
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("game_count"),
            F.sum("review_count").alias("review_count"),
            F.sum("positive_count").alias("positive_count"),
        )
        .select(
            "level",
            "price_category",
            "tag",
            "game_count",
            "review_count",
            "positive_count",
        )
    )


def tag_monthly_trend(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each tag's monthly review count, share of that month's reviews and average playtime."""
    dated_reviews = reviews.filter(not_null("date")).withColumn(
        "review_month", month_start("date")
    )
    per_game = dated_reviews.groupBy("app_id", "review_month").agg(*review_totals())
    per_tag = explode_tags(per_game.join(tag_sets(metadata), "app_id")).groupBy(
        "tag", "review_month"
    )
    tag_window = Window.partitionBy("tag").orderBy("review_month")
    has_previous_month = F.lag("review_month").over(tag_window) == F.add_months(
        "review_month", -1
    )
    return (
        per_tag.agg(*pooled_measures())
        .join(
            dated_reviews.groupBy("review_month").agg(
                F.count("*").alias("month_count")
            ),
            "review_month",
        )
        .select(
            "tag",
            "review_month",
            "review_count",
            (F.col("review_count") / F.col("month_count")).alias("review_share"),
            F.when(has_previous_month, F.lag("review_count").over(tag_window))
            .otherwise(0)
            .alias("previous_count"),
            "avg_hours",
        )
    )


def tag_cooccurrence(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the game count, average playtime and ``lift`` over independence for each pair of co-occurring tags.

    Pairs are generated within each game's row and partially aggregated, so the number of distinct tags bounds the
    shuffle size.
    """
    games = tag_sets(metadata)
    pairs = (
        games.join(playtime_per_game(reviews), "app_id", "left")
        .select("tags", "avg_hours", F.posexplode("tags").alias("index", "tag_a"))
        .select(
            "tag_a",
            "avg_hours",
            F.explode(F.slice("tags", F.col("index") + 2, F.size("tags"))).alias(
                "tag_b"
            ),
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.count("*").alias("game_count"), F.avg("avg_hours").alias("avg_hours"))
    )
    tag_counts = explode_tags(games).groupBy("tag").count()
    for side in ("a", "b"):
        pairs = pairs.join(
            tag_counts.toDF(f"tag_{side}", f"games_{side}"), f"tag_{side}"
        )
    lift = (F.col("game_count") / F.col("games_a")) * (
        games.agg(F.count("*")).scalar() / F.col("games_b")
    )
    return pairs.select("tag_a", "tag_b", "game_count", lift.alias("lift"), "avg_hours")
