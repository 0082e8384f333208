"""Field parsing and type conversions applied by the loads and the core layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmill.functions.bands import price_band
from playmill.functions.fields import parse_flag, parse_number, parse_time
from playmill.functions.json_objects import get_member, parse_string_list
from playmill.operators import screening
from playmill.operators.conversion import (
    convert_for_insert,
    convert_leniently,
    convert_strictly,
)
from playmill.plans.marts import parse_is_recommended
from playmill.plans.staging import game_id_from_json
from playmill.schemas import CORE_GAMES, CORE_REVIEWS, USERS
from playmill.sources.dataset import Dataset
from playmill.sources.json_lines import with_members


def delivered_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw review votes and hours as numbers, keeping fractions. Missing or unparseable values become null."""
    numeric_cols = (
        parse_number(name).alias(name) for name in ("helpful", "funny", "hours")
    )
    return Dataset(spark, sf_dir).raw_reviews.select("line_no", *numeric_cols)


def delivered_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw review dates as timestamps. Missing or unparseable values become null."""
    return Dataset(spark, sf_dir).raw_reviews.select(
        "line_no", parse_time("date").alias("date")
    )


def delivered_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw ``is_recommended`` values as booleans. Missing or unparseable values become null."""
    is_recommended = parse_flag("is_recommended").alias("is_recommended")
    return Dataset(spark, sf_dir).raw_reviews.select("line_no", is_recommended)


def verdicts_spelled_true(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag raw ``is_recommended`` values equal to ``true`` (ignoring case), the only string the price mart counts."""
    return parse_is_recommended(Dataset(spark, sf_dir).raw_reviews).select(
        "line_no", "is_recommended"
    )


def strictly_typed_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast raw users to the declared schema and flag the rows that would fail a strict load."""
    validated_df = convert_strictly(
        Dataset(spark, sf_dir).raw_users, USERS, carry=["line_no"]
    )
    return validated_df.select(
        "line_no", *USERS.names, F.isnotnull(screening.REASON).alias("is_rejected")
    )


def review_dates_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format review dates as strings with second precision, as in the core layer."""
    return convert_leniently(Dataset(spark, sf_dir).reviews, CORE_REVIEWS).select(
        "review_id", "date"
    )


def whole_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round review hours to integers using half-even rounding, as in the core layer."""
    return convert_leniently(Dataset(spark, sf_dir).reviews, CORE_REVIEWS).select(
        "review_id", "hours"
    )


def release_days(
    spark: SparkSession, sf_dir: str, fail_on_reject: bool = False
) -> DataFrame:
    """Parse each listing's release date. Invalid dates are rejected with a reason, or raise if ``fail_on_reject``."""
    schema = StructType([CORE_GAMES["app_id"], CORE_GAMES["date_release"]])
    validated_df = convert_for_insert(Dataset(spark, sf_dir).games, schema)
    return screening.select_outcomes(
        validated_df, *schema.names, fail_on_reject=fail_on_reject
    )


def exact_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast each listing's price to an exact decimal."""
    return convert_leniently(Dataset(spark, sf_dir).games, CORE_GAMES).select(
        "app_id", "price_final"
    )


def bounded_titles(
    spark: SparkSession, sf_dir: str, fail_on_reject: bool = False
) -> DataFrame:
    """Convert each listing's title, rating and Steam Deck flag to length-limited strings.

    Values over the limit are never truncated: the row is rejected with a reason, or raises if ``fail_on_reject``.
    """
    steam_deck_field = StructField("steam_deck", CORE_GAMES["rating"].dataType)
    schema = StructType(
        [
            CORE_GAMES["app_id"],
            CORE_GAMES["title"],
            CORE_GAMES["rating"],
            steam_deck_field,
        ]
    )
    validated_df = convert_for_insert(Dataset(spark, sf_dir).games, schema)
    return screening.select_outcomes(
        validated_df, *schema.names, fail_on_reject=fail_on_reject
    )


def price_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's price and its price band, if any."""
    band = price_band("price_final").alias("price_category")
    return Dataset(spark, sf_dir).games.select("app_id", "price_final", band)


def _json_field(dataset: Dataset, field_name: str, value_expr: Column) -> DataFrame:
    lines_df = with_members(dataset.raw_metadata).withColumn(
        "found", get_member("members", field_name)
    )
    return lines_df.select(
        F.col("position").alias("line_no"), value_expr.alias(field_name)
    )


def delivered_game_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each JSON line's game ID from a number, a boolean or a string of digits."""
    return _json_field(Dataset(spark, sf_dir), "app_id", game_id_from_json("found"))


def delivered_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each JSON line's tags, defaulting to an empty array if the value is not an array."""
    return _json_field(Dataset(spark, sf_dir), "tags", parse_string_list("found"))
