"""Strict parsers for raw text fields.

Spark's casts are too lenient for ingestion: they accept ``1d`` and ``Infinity`` as numbers
and ``2023`` as a timestamp. Each parser here validates the format first and returns null on a mismatch.
Spaces around a number, boolean or timestamp are ignored. Common formats are checked first as a fast path.

Fields are passed as SQL identifiers, and the parsers are written in Spark SQL. Building them from ``Column``
methods would take seconds of JVM calls for a single wide record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted boolean literals, in lower case.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

DIGITS = r"[+-]?[0-9]+"
_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)"
_ZERO = rf"[+-]?(?:0++(?:\.0*+)?|\.0++){_EXPONENT}?"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"

# In a CSV record, a quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def has_unclosed_quote(record: Column) -> Column:
    """Return whether a raw CSV record ends inside a quoted field."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a raw CSV record, or null if it has an unclosed quote."""
    return F.when(
        ~has_unclosed_quote(record),
        F.regexp_count(record, F.lit(rf"\G{_CSV_FIELD_PATTERN},")) + 1,
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names read from files may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *+(?:{pattern}) *+\z'"


def _is_one_of(text: str, tokens: Iterable[str]) -> str:
    return f"{text} IN ({', '.join(map(repr, tokens))})"


def has_format(text: str, pattern: str) -> Column:
    """Return whether the whole field matches a regular expression, ignoring surrounding spaces."""
    return F.expr(_matches(text, pattern))


def is_missing(text: str) -> Column:
    """Return whether the field is null, empty or exactly one of the missing-value tokens."""
    return F.expr(f"{text} IS NULL OR {_is_one_of(text, MISSING_TOKENS)}")


def parse_text(text: str) -> Column:
    """Return the field unchanged, or null if it is missing."""
    return F.expr(f"CASE WHEN NOT {_is_one_of(text, MISSING_TOKENS)} THEN {text} END")


def parse_number(text: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    is_number = _matches(text, f"{_MANTISSA}{_EXPONENT}?")
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(rf"""
        CASE
            WHEN {text} RLIKE r'\A[0-9]{{1,18}}+\.[0-9]++\z' THEN {value}
            WHEN {is_number} AND abs({value}) < double('Infinity') THEN {value}
        END
    """)


def parse_integer(
    text: str, data_type: DataType = LongType(), *, cut_fraction: bool = False
) -> Column:
    """Parse an integer that fits ``data_type``. Fractions yield null, or truncate toward zero with ``cut_fraction``.

    The value is never converted through a double, so 64-bit ids keep full precision.
    """
    sql_type = data_type.simpleString()
    fraction_digit = "[0-9]" if cut_fraction else "0"
    is_plain = _matches(text, rf"{DIGITS}(?:\.{fraction_digit}*)?")
    is_zero = _matches(text, rf"{_ZERO}|[+-]?\.{fraction_digit}+")
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    exact = f"try_cast({text} AS DECIMAL(38, 19))"
    # Check the magnitude first, because casting a value like 1e-99999999 to decimal takes minutes.
    return F.expr(rf"""
        CASE
            WHEN {text} RLIKE r'\A[0-9]++\z' THEN try_cast({text} AS {sql_type})
            WHEN {is_plain} THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
            WHEN {is_zero} THEN CAST(0 AS {sql_type})
            WHEN {_matches(text, _MANTISSA + _EXPONENT)} THEN CASE
                WHEN {magnitude} < 0.5 THEN IF({cut_fraction}, CAST(0 AS {sql_type}), NULL)
                WHEN {magnitude} < 1e19 AND ({cut_fraction} OR {exact} % 1 = 0) THEN try_cast({exact} AS {sql_type})
            END
        END
    """)


def parse_flag(text: str) -> Column:
    """Parse a boolean from true/t/yes/y/1 or false/f/no/n/0, ignoring case."""
    is_true, is_false = (
        _matches(text, "(?i)" + "|".join(tokens))
        for tokens in (TRUE_TOKENS, FALSE_TOKENS)
    )
    return F.expr(f"""
        CASE
            WHEN {text} IN ('true', 'false') THEN {text} = 'true'
            WHEN {is_true} THEN true
            WHEN {is_false} THEN false
        END
    """)


def _parse_formatted_time(text: str, date_format: str) -> Column:
    # Parse as UTC and add the seconds to the epoch, so the result is independent of the session time zone.
    trimmed = F.trim(F.expr(text))
    instant = F.try_to_timestamp(
        F.concat(trimmed, F.lit(" Z")), F.lit(f"{date_format} X")
    )
    value = F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    reformatted = F.to_json(F.array(value), {"timestampNTZFormat": date_format})
    return F.when(
        (reformatted == F.to_json(F.array(trimmed))) & (F.year(value) > 0), value
    )


def parse_time(text: str, date_format: str | None = None) -> Column:
    """Parse an ISO date with an optional time as ``TIMESTAMP_NTZ``, truncating fractional seconds.

    With ``date_format``, a Spark pattern such as ``dd/MM/yyyy``, accept only valid timestamps that match it exactly.
    """
    if date_format:
        return _parse_formatted_time(text, date_format)
    value = f"try_cast(substring_index({text}, '.', 1) AS TIMESTAMP_NTZ)"
    return F.expr(f"CASE WHEN {_matches(text, _TIME)} THEN {value} END")


def parse_field(
    text: str,
    data_type: DataType,
    *,
    cut_fraction: bool = False,
    date_format: str | None = None,
) -> Column:
    """Parse a field as ``data_type``, returning null if it is missing, malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type, cut_fraction=cut_fraction)
    if isinstance(data_type, TimestampNTZType):
        return parse_time(text, date_format)
    parsers = {
        StringType: parse_text,
        DoubleType: parse_number,
        BooleanType: parse_flag,
    }
    if type(data_type) not in parsers:
        raise TypeError(
            f"There is no text format for {data_type.simpleString()} columns"
        )
    return parsers[type(data_type)](text)
