"""Entry points that run the warehouse jobs on a dataset folder.

Each function builds its tables in a temporary warehouse and returns the stored result. The dataset's typed
tables serve as the staging layer, but still include add-ons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.plans import core, facts, history, incremental, marts, per_game
from playmill.schemas import CORE, MART, STAGING
from playmill.sources.dataset import Dataset
from playmill.sources.warehouse import Warehouse


def _write_and_read_mart(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.temporary(spark).table(MART, name)
    table.replace(df)
    return table.read()


def _create_warehouse_with_hours_mart(data: Dataset) -> Warehouse:
    warehouse = data.as_staging("recommendations")
    marts.build_hours_mart(warehouse, per_game.exclude_add_ons(data.games))
    return warehouse


def _ingest_raw_reviews(warehouse: Warehouse, data: Dataset) -> DataFrame:
    return incremental.ingest_reviews(
        warehouse, data.raw_reviews.withColumnRenamed("line_no", "position"), "delivery"
    )


def hours_by_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the hours mart: mean per-game playtime for each ``positive_ratio``."""
    return (
        _create_warehouse_with_hours_mart(Dataset(spark, sf_dir))
        .table(MART, marts.HOURS_MART)
        .read()
    )


def price_review_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the price mart: reviewed games, reviews and positive reviews per price band, cheapest first."""
    data = Dataset(spark, sf_dir)
    mart = marts.price_mart(
        per_game.exclude_add_ons(data.games),
        per_game.review_counts_per_game(data.reviews),
    )
    return marts.sort_by_price_band(_write_and_read_mart(spark, marts.PRICE_MART, mart))


def tags_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tag mart: occurrence count and mean per-game playtime for each tag."""
    data = Dataset(spark, sf_dir)
    mart = marts.tags_mart(
        data.metadata, per_game.whole_hour_playtime_per_game(data.reviews)
    )
    return _write_and_read_mart(spark, marts.TAGS_MART, mart)


def rating_hours_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman correlation between rating and playtime over the rows of the stored hours mart."""
    warehouse = _create_warehouse_with_hours_mart(Dataset(spark, sf_dir))
    marts.build_correlation(warehouse)
    return warehouse.table(MART, marts.CORRELATION).read()


def core_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the core games table: seven columns, with a typed date, length-limited strings and a decimal price."""
    warehouse = Dataset(spark, sf_dir).as_staging("games")
    core.build_core_games(warehouse)
    return warehouse.table(CORE, "games").read()


def core_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the core reviews table: whole hours, with ``date`` and ``is_recommended`` as strings."""
    warehouse = Dataset(spark, sf_dir).as_staging("recommendations")
    core.build_core_reviews(warehouse)
    return warehouse.table(CORE, "recommendations").read()


def core_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the core users table twice; the second build overwrites the first."""
    warehouse = Dataset(spark, sf_dir).as_staging("users")
    core.build_core_users(warehouse)
    core.build_core_users(warehouse)
    return warehouse.table(CORE, "users").read()


def core_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the core metadata table: games with at least one tag."""
    warehouse = Dataset(spark, sf_dir).as_staging("games_metadata")
    core.build_core_metadata(warehouse)
    return warehouse.table(CORE, "metadata").read()


def avg_hours_view(
    spark: SparkSession, sf_dir: str, published_on: str = "2023-01-01"
) -> DataFrame:
    """Publish the mean-hours-per-game view over reviews before ``published_on``, append the rest, then read it."""
    reviews = Dataset(spark, sf_dir).reviews
    is_before_cutoff = F.col("date") < F.lit(published_on).cast("timestamp_ntz")
    table = Warehouse.temporary(spark).table(STAGING, "recommendations")
    table.replace(reviews.filter(is_before_cutoff))
    view = marts.publish_hours_view(table)
    table.append(reviews.filter(~is_before_cutoff | F.col("date").isNull()))
    return spark.table(view)


def review_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table: every review enriched with game and user attributes."""
    data = Dataset(spark, sf_dir)
    enriched_reviews = facts.build_review_facts(
        data.reviews, data.games, data.users, data.metadata
    )
    return _write_and_read_mart(spark, facts.REVIEW_FACTS, enriched_reviews)


def insert_ignore_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the delivered tag lists of new games and return the metadata table."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    metadata = warehouse.table(STAGING, "metadata")
    metadata.replace(data.metadata)
    incremental.add_tag_lists(warehouse, data.raw_metadata, delivery_id="delivery")
    return metadata.read()


def upsert_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivery of new and updated reviews and return the staging reviews table."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    incremental.create_review_store(warehouse, data.reviews)
    incremental.merge_reviews(warehouse, _ingest_raw_reviews(warehouse, data))
    return incremental.review_store(warehouse).read()


def append_reviews_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the delivery's new reviews and return the stored and newly added review counts per month."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    incremental.create_review_store(warehouse, data.reviews)
    delivery = _ingest_raw_reviews(warehouse, data)
    return incremental.monthly_counts(
        warehouse, incremental.append_unseen_reviews(warehouse, delivery)
    )


def hours_by_rating_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the hours mart from historical reviews, then update it incrementally from the delivery alone."""
    data = Dataset(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    games = per_game.exclude_add_ons(data.games)
    incremental.update_hours_mart(warehouse, games, {"history": data.reviews})
    incremental.update_hours_mart(
        warehouse, games, {"delivery": _ingest_raw_reviews(warehouse, data)}
    )
    return warehouse.table(MART, marts.HOURS_MART).read()


def backfill_mart_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill month-end snapshots of all marts and the correlation for each month with reviews."""
    data = Dataset(spark, sf_dir)
    snapshots = history.build_mart_history(
        per_game.exclude_add_ons(data.games), data.reviews, data.metadata
    )
    return _write_and_read_mart(spark, history.MART_HISTORY, snapshots)
