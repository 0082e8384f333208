"""Warehouse layer names and schemas for the staging and core tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

STAGING = "staging"
CORE = "core"
VIEWS = "views"
MART = "mart"
STATE = "state"
QUARANTINE = "quarantine"

MAX_TEXT_LENGTH = 255

# Corrupt record column for CSV: the raw text of a record with an unclosed quote or wrong field count, else null.
MALFORMED = "playmill_malformed"


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_columns(names: Iterable[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


GAMES = _columns(
    app_id=LongType(),
    title=StringType(),
    date_release=StringType(),
    win=BooleanType(),
    mac=BooleanType(),
    linux=BooleanType(),
    rating=StringType(),
    positive_ratio=LongType(),
    user_reviews=LongType(),
    price_final=DoubleType(),
    price_original=DoubleType(),
    discount=DoubleType(),
    steam_deck=BooleanType(),
)

# Strict and cleaned loads parse the release date; the default load leaves that to the core layer.
DATED_GAMES = StructType(
    [
        (
            StructField(field.name, TimestampNTZType())
            if field.name == "date_release"
            else field
        )
        for field in GAMES
    ]
)

REVIEWS = _columns(
    app_id=LongType(),
    helpful=IntegerType(),
    funny=IntegerType(),
    date=TimestampNTZType(),
    is_recommended=BooleanType(),
    hours=DoubleType(),
    user_id=LongType(),
    review_id=LongType(),
)

USERS = _columns(user_id=LongType(), products=IntegerType(), reviews=IntegerType())

METADATA = _columns(app_id=LongType(), tags=ArrayType(StringType()))

CORE_GAMES = _columns(
    app_id=LongType(),
    title=VarcharType(MAX_TEXT_LENGTH),
    date_release=DateType(),
    rating=VarcharType(MAX_TEXT_LENGTH),
    positive_ratio=IntegerType(),
    user_reviews=IntegerType(),
    price_final=DecimalType(38, 18),
)

CORE_REVIEWS = _columns(
    app_id=LongType(),
    helpful=IntegerType(),
    funny=IntegerType(),
    date=VarcharType(MAX_TEXT_LENGTH),
    is_recommended=VarcharType(MAX_TEXT_LENGTH),
    hours=IntegerType(),
    user_id=LongType(),
    review_id=LongType(),
)
