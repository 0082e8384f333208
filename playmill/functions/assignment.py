"""Assignment casts: type conversions that follow the rules relational databases apply on insert.

A plain cast would truncate 2.7 to 2, ignore the ``VARCHAR(n)`` length limit, and fail or not depending on the
session's ANSI mode. Here a value that doesn't fit always becomes null, and the caller decides how to handle it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from playmill.functions.fields import is_missing, parse_field, parse_time
from playmill.functions.numbers import round_to_integer, to_shortest_decimal
from playmill.functions.temporal import timestamp_text

# Maximum length of each type's string representation.
_MAX_STRING_LENGTHS = {
    BooleanType(): len("false"),
    TimestampNTZType(): len("+294247-01-10 04:00:54"),
}


def is_safe_cast(source: DataType, target: DataType) -> bool:
    """Return whether every ``source`` value fits the ``target`` type, so that no per-row validation is needed."""
    if isinstance(target, VarcharType) and source in _MAX_STRING_LENGTHS:
        return _MAX_STRING_LENGTHS[source] <= target.length
    return source == target


def assign(
    column: str,
    source: DataType,
    target: DataType,
    *,
    cut_fraction: bool = False,
    date_format: str | None = None,
) -> Column:
    """Cast ``column``, a SQL identifier, from ``source`` to ``target``. Values that don't fit become null.

    Strings go through the source field parsers, except for ``VARCHAR`` targets, where they are stored unchanged.
    """
    value = F.expr(column)
    if isinstance(target, VarcharType):
        text = (
            timestamp_text(column)
            if isinstance(source, TimestampNTZType)
            else value.cast("string")
        )
        return (
            text
            if is_safe_cast(source, target)
            else F.when(F.length(text) <= target.length, text)
        )
    if isinstance(source, StringType):
        if isinstance(target, DateType):
            return parse_time(column, date_format).cast(target)
        return parse_field(
            column, target, cut_fraction=cut_fraction, date_format=date_format
        )
    if isinstance(source, DoubleType) and isinstance(target, IntegralType):
        return round_to_integer(column, target)
    if isinstance(source, DoubleType) and isinstance(target, DecimalType):
        return to_shortest_decimal(column, target)
    return value.try_cast(target)


def is_missing_value(column: str, source: DataType, target: DataType) -> Column:
    """Return whether ``assign`` yields null because the value is missing, rather than because the cast failed."""
    is_parsed = isinstance(source, StringType) and not isinstance(target, VarcharType)
    return is_missing(column) if is_parsed else F.isnull(column)
