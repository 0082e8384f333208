"""Row filters and column projections applied on the way to the core layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators import screening
from playmill.operators.cleaning import clean_records
from playmill.operators.skew import lookup_join
from playmill.plans import core, staging
from playmill.plans.per_game import game_ids, exclude_add_ons
from playmill.schemas import CORE_GAMES, DATED_GAMES
from playmill.sources.dataset import Dataset
from playmill.sources.json_lines import with_members


def core_game_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the seven listing columns used by the core layer, keeping their staging types."""
    return Dataset(spark, sf_dir).games.select(CORE_GAMES.names)


def retained_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings, excluding add-ons."""
    return exclude_add_ons(Dataset(spark, sf_dir).games)


def retained_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct game IDs of the retained listings."""
    return game_ids(retained_games(spark, sf_dir))


def reviews_of_retained_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return reviews of retained games, using a semi join so duplicate listings don't duplicate reviews."""
    return lookup_join(
        Dataset(spark, sf_dir).reviews,
        retained_ids(spark, sf_dir),
        "app_id",
        "left_semi",
    )


def complete_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reviews that have no null values."""
    return Dataset(spark, sf_dir).reviews.dropna()


def distinct_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reviews with exact duplicates removed."""
    return Dataset(spark, sf_dir).reviews.distinct()


def cleaned_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stored listings and drop rows with nulls or an unparseable release date."""
    return clean_records(Dataset(spark, sf_dir).games, DATED_GAMES)


def lines_with_both_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the JSON lines with top-level ``app_id`` and ``tags`` keys. A null-valued key counts as present."""
    lines_df = with_members(Dataset(spark, sf_dir).raw_metadata)
    matched_df = lines_df.filter(
        F.array_contains("members.name", "app_id")
        & F.array_contains("members.name", "tags")
    )
    return matched_df.select(F.col("position").alias("line_no"), "line")


def extracted_tag_lists(
    spark: SparkSession, sf_dir: str, fail_on_reject: bool = False
) -> DataFrame:
    """Return each JSON line's game ID, tags and outcome (loaded, filtered or rejected). Optionally fail on rejects."""
    validated_df = staging.validate_tag_lists(Dataset(spark, sf_dir).raw_metadata)
    line_no = F.col("position").alias("line_no")
    return screening.select_outcomes(
        validated_df, line_no, "app_id", "tags", fail_on_reject=fail_on_reject
    )


def winning_tag_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first accepted tag list for each game, in file order."""
    return screening.get_accepted_rows(
        staging.deduplicate_tag_lists(Dataset(spark, sf_dir).raw_metadata)
    )


def tagged_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the games with a non-empty tag list."""
    return core.filter_tagged_games(Dataset(spark, sf_dir).metadata)
