"""Validate and read a delivery: the four source files sent by the store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmill.schemas import GAMES, REVIEWS, USERS
from playmill.sources.csv_files import LATIN_1, read_records
from playmill.sources.inputs import ValidatedInput, validate_inputs
from playmill.sources.json_lines import read_lines

# Source path within a delivery for each staging table. Each may be a single file or a folder of files.
DELIVERY_FILES = {
    "games": "games.csv",
    "recommendations": "recommendations.csv",
    "users": "users.csv",
    "metadata": "games_metadata.json",
}


@dataclass(frozen=True)
class Delivery:
    """Raw records from the three CSV files and lines from the JSON file, each with a ``position`` column."""

    games: DataFrame
    reviews: DataFrame
    users: DataFrame
    metadata: DataFrame


def validate_delivery(spark: SparkSession, folder: str) -> dict[str, ValidatedInput]:
    """Return the validated input for each staging table. Raise if any input is missing or empty."""
    return validate_inputs(
        spark,
        {table: f"{folder}/{file_name}" for table, file_name in DELIVERY_FILES.items()},
    )


def read_delivery(
    spark: SparkSession, folder: str, *, encoding: str = LATIN_1
) -> Delivery:
    """Validate and read the four source files in a delivery folder."""
    sources = validate_delivery(spark, folder)
    read_csv = partial(read_records, spark, encoding=encoding, in_order=True)
    return Delivery(
        games=read_csv(sources["games"], GAMES.names),
        reviews=read_csv(sources["recommendations"], REVIEWS.names),
        users=read_csv(sources["users"], USERS.names),
        metadata=read_lines(spark, sources["metadata"]),
    )
