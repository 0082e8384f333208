"""The hours, price and tag marts and the rating/playtime correlation.

Each mart is computed from per-game review aggregates, so batch, incremental and streaming jobs share its
definition. The marts intentionally differ in how they handle a game without reviews: it has zero playtime in the
hours mart, is excluded from the price mart, and is counted but not averaged in the tag mart.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.bands import price_band
from playmill.functions.nulls import not_null
from playmill.functions.numbers import round_mean_for_ranking
from playmill.functions.text import equals_ignoring_case
from playmill.operators.correlation import spearman
from playmill.plans.per_game import (
    playtime_per_game,
    review_counts_per_game,
    explode_tags,
)
from playmill.schemas import CORE, MART, STAGING, STATE
from playmill.sources.tables import LoadReport, Table
from playmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HOURS_VIEW = "avg_hours_per_game"
HOURS_MART = "average_hours_hypothesis"
PRICE_MART = "price_review_summary"
TAGS_MART = "tags_summary"
HOURS_TOTALS = "hours_totals"
CORRELATION = "rating_hours_correlation"


def listing_playtime(games: DataFrame, playtime: DataFrame) -> DataFrame:
    """Return the number of ``listings`` and mean ``hours`` (0 if missing) per game and ``positive_ratio``.

    Duplicate listings are aggregated before the join to avoid skew from a hot key.
    """
    listings = games.groupBy("app_id", "positive_ratio").agg(
        F.count("*").alias("listings")
    )
    hours = F.coalesce("avg_hours", F.lit(0.0))
    return listings.join(playtime, "app_id", "left").select(
        *listings.columns, hours.alias("hours")
    )


def hours_mart(games: DataFrame, playtime: DataFrame) -> DataFrame:
    """Compute mean playtime per ``positive_ratio``, to show whether higher-rated games are played longer.

    All listings have equal weight, regardless of review count.
    """
    weighted_mean = F.sum(F.col("listings") * F.col("hours")) / F.sum("listings")
    return (
        listing_playtime(games, playtime)
        .groupBy("positive_ratio")
        .agg(weighted_mean.alias("avg_hours"))
    )


def listing_pairs(games: DataFrame) -> DataFrame:
    """Compute ``listing_pairs`` per game and price band: the game's listings in the band times its total listings.

    This gives the row count of a self-join of ``games`` on ``app_id`` without running the join.
    """
    band_counts = (
        games.filter(not_null("app_id"))
        .groupBy("app_id", price_band("price_final").alias("price_category"))
        .agg(F.count("*").alias("listings"))
    )
    pair_count = F.col("listings") * F.sum("listings").over(
        Window.partitionBy("app_id")
    )
    return band_counts.select(
        "app_id", "price_category", pair_count.alias("listing_pairs")
    )


def price_mart(games: DataFrame, review_counts: DataFrame) -> DataFrame:
    """Count reviewed games, reviews and positive reviews per price band.

    Reviews are counted once per pair of listings, so the reviews of a game listed twice are counted four times.
    """
    pair_count = F.col("listing_pairs")
    return (
        listing_pairs(games)
        .join(review_counts, "app_id")
        .groupBy("price_category")
        .agg(
            F.count("*").alias("game_count"),
            F.sum(pair_count * F.col("review_count")).alias("total_reviews_count"),
            F.sum(pair_count * F.col("positive_count")).alias("positive_reviews_count"),
        )
    )


def sort_by_price_band(mart: DataFrame) -> DataFrame:
    """Sort the price mart by ascending price band, with nulls last."""
    return mart.orderBy(F.col("price_category").asc_nulls_last())


def tags_mart(metadata: DataFrame, playtime: DataFrame) -> DataFrame:
    """Compute the occurrence count and mean per-game playtime for each tag.

    Add-ons and duplicate tags within a list are included. Tags are exploded after the join, so the join shuffles
    one row per game rather than one per tag.
    """
    return (
        explode_tags(metadata.join(playtime, "app_id", "left"))
        .groupBy("tag")
        .agg(
            F.count("app_id").alias("game_count"), F.avg("avg_hours").alias("avg_hours")
        )
    )


def rating_correlation(hours: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n`` and ``spearman_corr`` between rating and playtime in the hours mart, grouped by ``keys``."""
    rounded = hours.select(
        *keys, "positive_ratio", round_mean_for_ranking("avg_hours").alias("avg_hours")
    )
    return spearman(rounded, "positive_ratio", "avg_hours", keys).select(
        *keys, "n", "spearman_corr"
    )


def overview(
    hours: DataFrame,
    price: DataFrame,
    tags: DataFrame,
    correlation: DataFrame,
    *keys: str,
) -> DataFrame:
    """Union all marts and the correlation into one table; columns that don't apply to a mart are null."""
    count_cols = ["game_count", "total_reviews_count", "positive_reviews_count"]
    mart_dfs = [
        price.selectExpr(
            *keys, "'price' AS mart", "price_category AS group_key", *count_cols
        ),
        hours.selectExpr(
            *keys,
            "'hours' AS mart",
            "string(positive_ratio) AS group_key",
            "avg_hours AS value",
        ),
        tags.selectExpr(
            *keys,
            "'tags' AS mart",
            "tag AS group_key",
            "game_count",
            "avg_hours AS value",
        ),
        correlation.selectExpr(
            *keys, "'correlation' AS mart", "spearman_corr AS value"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), mart_dfs)


def publish_hours_view(reviews: Table) -> str:
    """Create or replace the view of mean hours per game and return its name. The view reflects later table changes."""
    query = f"SELECT app_id, avg(hours) AS avg_hours FROM {reviews.sql_name()} GROUP BY app_id"
    return reviews.warehouse.replace_view(HOURS_VIEW, query)


def build_hours_mart(
    warehouse: Warehouse, games: DataFrame | None = None
) -> LoadReport:
    """Rebuild the hours view and mart. ``games`` defaults to the staged games.

    Reads staging rather than core, because only staging preserves fractional hours. The state from earlier
    incremental updates is cleared, since it belongs to the mart being replaced.
    """
    warehouse.table(STATE, HOURS_TOTALS).clear()
    games = warehouse.table(STAGING, "games").read() if games is None else games
    playtime = warehouse.spark.table(
        publish_hours_view(warehouse.table(STAGING, "recommendations"))
    )
    return warehouse.table(MART, HOURS_MART).replace(hours_mart(games, playtime))


def parse_is_recommended(core_reviews: DataFrame) -> DataFrame:
    """Convert ``is_recommended`` back to a boolean; only the string ``true`` (case-insensitive) is true."""
    return core_reviews.withColumn(
        "is_recommended", equals_ignoring_case("is_recommended", "true")
    )


def build_price_mart(warehouse: Warehouse) -> LoadReport:
    """Rebuild the price mart from the core layer."""
    reviews = parse_is_recommended(warehouse.table(CORE, "recommendations").read())
    mart = price_mart(
        warehouse.table(CORE, "games").read(), review_counts_per_game(reviews)
    )
    return warehouse.table(MART, PRICE_MART).replace(mart)


def build_tags_mart(warehouse: Warehouse) -> LoadReport:
    """Rebuild the tag mart from the core layer."""
    playtime = playtime_per_game(warehouse.table(CORE, "recommendations").read())
    return warehouse.table(MART, TAGS_MART).replace(
        tags_mart(warehouse.table(CORE, "metadata").read(), playtime)
    )


def build_correlation(warehouse: Warehouse) -> LoadReport:
    """Compute the correlation from the stored hours mart, write it, and log it with a preview of the mart."""
    hours = warehouse.table(MART, HOURS_MART).read()
    table = warehouse.table(MART, CORRELATION)
    report = table.replace(rating_correlation(hours))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Hours mart begins with %s",
            [tuple(row) for row in preview(hours).collect()],
        )
        logger.info(
            "Rating/playtime coefficient: %s", table.read().first()["spearman_corr"]
        )
    return report


def preview(hours: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the hours mart rows with the lowest ``positive_ratio``."""
    return hours.orderBy(F.col("positive_ratio").asc_nulls_last()).limit(num_rows)
