"""Table write operations, each run against a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.operators.conversion import convert_for_insert, convert_strictly
from playmill.plans.marts import publish_hours_view
from playmill.plans.per_game import whole_hour_playtime_per_game, exclude_add_ons
from playmill.plans.staging import validate_reviews
from playmill.quality.loads import load_summary
from playmill.schemas import CORE, CORE_GAMES, STAGING, USERS
from playmill.sources.dataset import Dataset
from playmill.sources.warehouse import Warehouse


def appended_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the stored reviews and then the valid raw reviews to a new table, and return its contents."""
    dataset = Dataset(spark, sf_dir)
    table = Warehouse.temporary(spark).table(STAGING, "recommendations")
    table.append(dataset.reviews)
    table.append(validate_reviews(dataset.raw_reviews))
    return table.read()


def replaced_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a table of stored users with the valid raw users and return its contents."""
    dataset = Dataset(spark, sf_dir)
    table = Warehouse.temporary(spark).table(STAGING, "users")
    table.replace(dataset.users)
    table.replace(convert_strictly(dataset.raw_users, USERS))
    return table.read()


def stored_game_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a table of average rounded hours per game, taking its schema from the query."""
    table = Warehouse.temporary(spark).table(CORE, "game_playtime")
    table.replace(whole_hour_playtime_per_game(Dataset(spark, sf_dir).reviews))
    return table.read()


def inserted_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the retained listings and insert them into a table with the declared core schema."""
    table = Warehouse.temporary(spark).table(CORE, "games", CORE_GAMES)
    table.append(
        convert_for_insert(exclude_add_ons(Dataset(spark, sf_dir).games), CORE_GAMES)
    )
    return table.read()


def published_hours_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create and read a view of average hours per game over the source reviews, without copying data."""
    warehouse = Dataset(spark, sf_dir).as_staging("recommendations")
    return spark.table(publish_hours_view(warehouse.table(STAGING, "recommendations")))


def review_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw reviews and return the row counts observed during the write."""
    table = Warehouse.temporary(spark).table(STAGING, "recommendations")
    return load_summary(
        spark,
        {
            table.name: table.replace(
                validate_reviews(Dataset(spark, sf_dir).raw_reviews)
            )
        },
    )
