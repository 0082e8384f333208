"""Entry points that run each report on a dataset directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.operators.correlation import spearman
from playmill.operators.ranking import with_average_rank
from playmill.reports import (
    accounts,
    estimates,
    games,
    playtime,
    prices,
    significance,
    tags,
)
from playmill.schemas import STATE
from playmill.sources.dataset import Dataset
from playmill.sources.warehouse import Warehouse


def game_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return review metrics for each game, including its observed and store-reported approval."""
    dataset = Dataset(spark, sf_dir)
    return games.game_scorecard(dataset.games, dataset.reviews)


def top_helpful_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each game's three most helpful positive and three most helpful negative reviews."""
    return games.top_helpful_reviews(Dataset(spark, sf_dir).reviews)


def rolling_game_approval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each game's 30-day rolling and cumulative approval by day."""
    return games.rolling_game_approval(Dataset(spark, sf_dir).reviews)


def negative_review_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a game's negative reviews spiked above its recent baseline."""
    return games.negative_review_bursts(Dataset(spark, sf_dir).reviews)


def reviews_by_game_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate review volume, approval and playtime by months since release."""
    dataset = Dataset(spark, sf_dir)
    return games.reviews_by_game_age(dataset.games, dataset.reviews)


def price_band_approval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean approval and its margin of error for each price band."""
    dataset = Dataset(spark, sf_dir)
    return prices.price_band_approval(dataset.games, dataset.reviews)


def latest_review_per_user_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest review for each user and game."""
    return accounts.latest_review_per_user_game(Dataset(spark, sf_dir).reviews)


def library_size_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate reviews and playtime by user library size."""
    dataset = Dataset(spark, sf_dir)
    return accounts.library_size_segments(dataset.users, dataset.reviews)


def reviewer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by the month of each user's first review."""
    return accounts.reviewer_cohort_retention(Dataset(spark, sf_dir).reviews)


def top_games_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten games per tag by average playtime."""
    dataset = Dataset(spark, sf_dir)
    return tags.top_games_per_tag(dataset.metadata, dataset.reviews)


def price_tag_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count games and reviews by price band and tag, with subtotals."""
    dataset = Dataset(spark, sf_dir)
    return tags.price_tag_cube(dataset.games, dataset.metadata, dataset.reviews)


def tag_monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tag's monthly review share and average playtime."""
    dataset = Dataset(spark, sf_dir)
    return tags.tag_monthly_trend(dataset.metadata, dataset.reviews)


def tag_playtime_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each tag for a significant difference in playtime, correcting for multiple comparisons."""
    dataset = Dataset(spark, sf_dir)
    return significance.tag_playtime_significance(dataset.metadata, dataset.reviews)


def tag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the game count, lift and average playtime for each pair of co-occurring tags."""
    dataset = Dataset(spark, sf_dir)
    return tags.tag_cooccurrence(dataset.metadata, dataset.reviews)


def average_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all reviews globally by playtime, assigning ties their average rank."""
    return with_average_rank(
        Dataset(spark, sf_dir).reviews.select("review_id", "hours"),
        "hours",
        "hours_rank",
    )


def hours_percentiles_per_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each game's exact playtime percentiles."""
    return playtime.hours_percentiles_per_game(Dataset(spark, sf_dir).reviews)


def approval_by_playtime_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approval by playtime decile, with deciles assigned within each game."""
    return playtime.approval_by_playtime_decile(Dataset(spark, sf_dir).reviews)


def spearman_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rank-difference Spearman coefficient between playtime and helpful votes over all reviews."""
    return spearman(Dataset(spark, sf_dir).reviews, "hours", "helpful")


def game_level_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation between approval and playtime over individual games rather than mart rows."""
    dataset = Dataset(spark, sf_dir)
    return playtime.game_level_correlation(dataset.games, dataset.reviews)


def tag_rating_hours_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman correlation between approval and playtime within each tag."""
    dataset = Dataset(spark, sf_dir)
    return playtime.tag_rating_hours_correlation(
        dataset.games, dataset.metadata, dataset.reviews
    )


def correlation_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rating/playtime Spearman correlation with a 95% bootstrap confidence interval."""
    dataset = Dataset(spark, sf_dir)
    return playtime.correlation_bootstrap(dataset.games, dataset.reviews)


def approx_reviewers_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct reviewers per tag."""
    dataset = Dataset(spark, sf_dir)
    return estimates.approx_reviewers_per_tag(dataset.metadata, dataset.reviews)


def approx_reviewer_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct reviewers by month, year and overall from persisted monthly sketches."""
    sketch_table = Warehouse.temporary(spark).table(STATE, estimates.REVIEWER_SKETCHES)
    sketch_table.replace(
        estimates.monthly_reviewer_sketches(Dataset(spark, sf_dir).reviews)
    )
    return estimates.roll_up_reviewers(sketch_table.read())


def approx_hours_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of playtime for each approval percentage."""
    dataset = Dataset(spark, sf_dir)
    return estimates.approx_hours_quantiles(dataset.games, dataset.reviews)


def approx_most_reviewed_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the games that account for at least a minimum share of a year's reviews."""
    return estimates.approx_most_reviewed_games(Dataset(spark, sf_dir).reviews)


def approx_spearman(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pairwise Spearman correlations between playtime, helpful votes and funny votes over all reviews."""
    return estimates.approx_rank_correlations(
        Dataset(spark, sf_dir).reviews, ["hours", "helpful", "funny"]
    )
