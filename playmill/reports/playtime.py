"""Reports on the distribution of playtime and its correlation with approval and helpful votes."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.functions.numbers import round_mean_for_ranking
from playmill.operators import correlation, ranking
from playmill.operators.skew import explode_range
from playmill.plans.marts import listing_playtime
from playmill.plans.per_game import (
    max_per_id,
    playtime_per_game,
    explode_tags,
    tag_sets,
    exclude_add_ons,
)
from playmill.sources.scratch import materialize

PERCENTILES = {
    "p25_hours": 0.25,
    "median_hours": 0.5,
    "p75_hours": 0.75,
    "p95_hours": 0.95,
}


def hours_percentiles_per_game(reviews: DataFrame) -> DataFrame:
    """Compute each game's exact playtime percentiles, which are robust to outliers."""
    percentiles = ranking.exact_percentiles(
        reviews.filter(not_null("app_id")), "hours", ["app_id"], PERCENTILES
    )
    return percentiles.withColumnRenamed("total", "review_count")


def approval_by_playtime_decile(reviews: DataFrame) -> DataFrame:
    """Compute approval by playtime decile, with deciles assigned within each game."""
    counts = (
        reviews.filter(not_null("app_id", "hours", "is_recommended"))
        .groupBy("app_id", "hours")
        .agg(
            F.count("*").alias("ties"),
            F.count_if("is_recommended").alias("positive_count"),
        )
    )
    return (
        ranking.with_positions(counts, "hours", ["app_id"])
        .groupBy(F.expr("1 + 10 * below DIV total").cast("int").alias("decile"))
        .agg(
            F.sum("ties").alias("review_count"),
            (F.sum("positive_count") / F.sum("ties")).alias("positive_share"),
            (F.sum(F.col("hours") * F.col("ties")) / F.sum("ties")).alias("avg_hours"),
        )
    )


def _join_rating_and_playtime(games: DataFrame, reviews: DataFrame) -> DataFrame:
    joined = max_per_id(games, "app_id", "positive_ratio").join(
        playtime_per_game(reviews), "app_id"
    )
    return joined.dropna().withColumn(
        "compared_hours", round_mean_for_ranking("avg_hours")
    )


def game_level_correlation(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the game-level Pearson and tie-corrected Spearman correlations of approval and playtime."""
    game_metrics = materialize(_join_rating_and_playtime(games, reviews))
    return correlation.with_rank_pair(
        game_metrics, "positive_ratio", "compared_hours"
    ).agg(
        F.count("*").alias("game_count"),
        correlation.pearson("positive_ratio", "avg_hours").alias("pearson_corr"),
        correlation.pearson("x_rank", "y_rank").alias("spearman_corr"),
    )


def tag_rating_hours_correlation(
    games: DataFrame, metadata: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the tie-corrected Spearman correlation of approval and playtime for each tag with at least two games."""
    game_tags = explode_tags(
        materialize(
            _join_rating_and_playtime(games, reviews).join(tag_sets(metadata), "app_id")
        )
    )
    return (
        correlation.with_rank_pair(
            game_tags, "positive_ratio", "compared_hours", ["tag"]
        )
        .groupBy("tag")
        .agg(
            F.count("*").alias("game_count"),
            F.round(correlation.pearson("x_rank", "y_rank"), 9).alias("spearman_corr"),
        )
        .filter(F.col("game_count") >= 2)
    )


def _poisson_draw(random_bits: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) draw using inverse transform sampling."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(13)))
    draw = F.lit(len(cdf))
    for count, probability in reversed(list(enumerate(cdf))):
        draw = F.when(
            random_bits < int((probability - 0.5) * 2**64), count
        ).otherwise(draw)
    return draw


def correlation_bootstrap(
    games: DataFrame, reviews: DataFrame, num_resamples: int = 500
) -> DataFrame:
    """Compute the rating/playtime Spearman correlation with a 95% confidence interval by resampling listings.

    This is a Poisson bootstrap: each resample weights each listing by an independent draw, so a single aggregation
    builds all resampled marts. Draws are derived from hashes of the listing, which makes the interval reproducible.
    """
    listings = materialize(
        listing_playtime(exclude_add_ons(games), playtime_per_game(reviews))
    )
    is_original = F.col("resample") == 0
    marts = (
        explode_range(listings, F.col("listings"), "copy")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn(
            "random_bits",
            F.xxhash64(
                "app_id", F.isnull("app_id"), "positive_ratio", "copy", "resample"
            ),
        )
        .withColumn(
            "weight",
            F.when(is_original, 1).otherwise(_poisson_draw(F.col("random_bits"))),
        )
        .groupBy("resample", "positive_ratio")
        .agg(
            round_mean_for_ranking(
                F.try_divide(F.sum(F.col("weight") * F.col("hours")), F.sum("weight"))
            ).alias("avg_hours")
        )
        .filter(not_null("avg_hours"))
    )
    coefficients = (
        correlation.with_rank_pair(
            materialize(marts), "positive_ratio", "avg_hours", ["resample"]
        )
        .groupBy("resample")
        .agg(*correlation.rank_difference_measures())
    )
    resampled_corr = F.when(~is_original, F.col("spearman_corr"))
    return coefficients.agg(
        F.max(F.when(is_original, F.col("spearman_corr"))).alias("spearman_corr"),
        F.percentile(resampled_corr, 0.025).alias("lower_bound"),
        F.percentile(resampled_corr, 0.975).alias("upper_bound"),
    )
