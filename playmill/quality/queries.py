"""Entry points that run the data quality checks on a dataset directory and its delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.operators.cleaning import clean_records
from playmill.quality import blind_spots, deliveries, integrity
from playmill.schemas import DATED_GAMES, REVIEWS, USERS
from playmill.sources.dataset import Dataset
from playmill.sources.warehouse import Warehouse


def delivery_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the three delivered CSV files."""
    return deliveries.profile_delivery(Dataset(spark, sf_dir).delivery)


def rejection_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the delivered records that the strict loads would reject, by table and reason."""
    return deliveries.count_rejections(Dataset(spark, sf_dir).delivery)


def cleaning_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that each cleaning step removes from each delivered CSV file."""
    return deliveries.audit_cleaning_removals(
        Warehouse.temporary(spark), Dataset(spark, sf_dir).delivery
    )


def clean_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered games with incomplete, duplicate and unparseable records removed."""
    return clean_records(Dataset(spark, sf_dir).raw_games, DATED_GAMES)


def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered reviews with incomplete, duplicate and unparseable records removed."""
    return clean_records(Dataset(spark, sf_dir).raw_reviews, REVIEWS)


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the delivered users with incomplete, duplicate and unparseable records removed."""
    return clean_records(Dataset(spark, sf_dir).raw_users, USERS)


def game_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the delivery with the stored catalog to find new games and price changes."""
    dataset = Dataset(spark, sf_dir)
    return deliveries.price_changes(
        dataset.games, dataset.raw_games.withColumnRenamed("line_no", "position")
    )


def review_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run an upsert of the delivered reviews and return counts by status and changed columns."""
    dataset = Dataset(spark, sf_dir)
    return deliveries.review_changes(
        dataset.reviews, dataset.raw_reviews.withColumnRenamed("line_no", "position")
    )


def key_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, duplicate and orphan ids, which silently distort the marts."""
    dataset = Dataset(spark, sf_dir)
    return integrity.key_integrity_audit(
        dataset.games, dataset.metadata, dataset.users, dataset.reviews
    )


def user_review_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users whose reported review count doesn't match the loaded reviews."""
    dataset = Dataset(spark, sf_dir)
    return integrity.reconcile_review_counts(dataset.users, dataset.reviews)


def unbanded_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down the price mart's null band by reason."""
    dataset = Dataset(spark, sf_dir)
    return blind_spots.unbanded_prices(dataset.games, dataset.reviews)


def tag_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tags split across tag mart rows by differences in case, padding or Unicode normalization form."""
    return blind_spots.tag_spelling_variants(Dataset(spark, sf_dir).metadata)


def cleaning_effect_on_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the impact of incomplete and duplicate rows on the hours mart."""
    dataset = Dataset(spark, sf_dir)
    return blind_spots.cleaning_effect_on_hours(dataset.games, dataset.reviews)
