"""Numeric type conversions that avoid silent data loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Means are compared at this many decimal places, so that floating-point summation order can't break a tie.
TIE_DECIMALS = 6


def round_to_integer(column: str, data_type: DataType) -> Column:
    """Round to the nearest integer (half to even), returning null if the result doesn't fit the type."""
    return F.rint(column).try_cast(data_type)


def to_shortest_decimal(column: str, data_type: DataType) -> Column:
    """Convert a double to the shortest decimal that round-trips, so 2.01 is exactly 2.01. Overflow yields null."""
    value = F.col(column)
    # Spark casts via Java's string representation, which before Java 19 has extra digits for some large values.
    candidates = [F.format_string(f"%.{digits}e", value) for digits in (14, 15, 16)]
    shortest_text = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates)
    )
    return F.when(F.abs(value) >= 1e15, shortest_text.try_cast(data_type)).otherwise(
        value.try_cast(data_type)
    )


def round_mean_for_ranking(mean: Column | str) -> Column:
    """Round a mean to the precision used for ranking and ordering."""
    return F.round(mean, TIE_DECIMALS)


def round_score(score: Column, decimals: int) -> Column:
    """Round a score so that summation order can't change a ranking. ``round`` would be many times slower."""
    return F.rint(score * 10.0**decimals) / 10.0**decimals


def clip(column: Column | str, low: float, high: float) -> Column:
    """Clamp values to the range ``[low, high]``, preserving nulls."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(value < low, low).when(value > high, high).otherwise(value)
