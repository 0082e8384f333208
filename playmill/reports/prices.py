"""Reports on approval by price band."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.bands import price_band
from playmill.functions.nulls import not_null
from playmill.plans.per_game import max_per_id, review_counts_per_game, exclude_add_ons


def price_band_approval(
    games: DataFrame, reviews: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the ``mean_approval`` of the games in each price band and its ``margin`` of error.

    The price mart's totals are dominated by a few heavily reviewed games and inflated by duplicate listings. Here
    each game counts once, at its highest price. ``pooled_approval`` weights every review equally, for comparison.
    """
    review_counts = review_counts_per_game(reviews.filter(not_null("is_recommended")))
    approval = F.col("positive_count") / F.col("review_count")
    standard_error = F.stddev_samp(approval) / F.sqrt(F.count("*"))
    return (
        max_per_id(exclude_add_ons(games), "app_id", "price_final")
        .join(review_counts, "app_id")
        .groupBy(price_band("price_final").alias("price_category"))
        .agg(
            F.count("*").alias("game_count"),
            F.avg(approval).alias("mean_approval"),
            (NormalDist().inv_cdf((1 + confidence) / 2) * standard_error).alias(
                "margin"
            ),
            (F.sum("positive_count") / F.sum("review_count")).alias("pooled_approval"),
        )
    )
