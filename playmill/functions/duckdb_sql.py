"""DuckDB equivalents of the field parsers and price bands, used in the reference SQL that tests compare against."""

from __future__ import annotations

_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

NOT_ADD_ON_FILTER = "NOT regexp_matches(translate(coalesce(title, ''), 'ACDKLNORSTU', 'acdklnorstu'), 'dlc|soundtrack')"


def missing(field: str) -> str:
    return f"({field} IS NULL OR {field} IN ({_TOKENS}))"


def text(field: str) -> str:
    return f"(CASE WHEN NOT {missing(field)} THEN {field} END)"


def as_latin_1(field: str) -> str:
    """Return SQL that decodes the field's UTF-8 bytes as Latin-1, one character per byte."""
    characters = f"list_transform(regexp_extract_all(hex({field}), '..'), lambda pair: chr(('0x' || pair)::INT))"
    return f"array_to_string({characters}, '')"


def number(field: str) -> str:
    is_number = rf"regexp_full_match({field}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"TRY_CAST({field} AS DOUBLE)"
    return f"(CASE WHEN {is_number} AND isfinite({value}) THEN {value} END)"


def _decimal(field: str) -> str:
    return f"(CASE WHEN {number(field)} IS NOT NULL THEN TRY_CAST({field} AS DECIMAL(38, 18)) END)"


def truncate_number(field: str, data_type: str) -> str:
    """Return SQL that parses a number and truncates it toward zero."""
    return f"TRY_CAST(trunc({_decimal(field)}) AS {data_type})"


def whole(field: str, data_type: str) -> str:
    """Return SQL that parses an integer, yielding null if the value has a fractional part."""
    return f"(CASE WHEN {_decimal(field)} % 1 = 0 THEN {truncate_number(field, data_type)} END)"


def flag(field: str) -> str:
    token = f"lower(trim({field}, ' '))"
    return (
        f"(CASE WHEN {token} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {token} IN ('false', 'f', 'no', 'n', '0') THEN false END)"
    )


def time(field: str) -> str:
    is_time = rf"regexp_full_match({field}, ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *')"
    return f"(CASE WHEN {is_time} THEN TRY_CAST(left(trim({field}, ' '), 19) AS TIMESTAMP) END)"


def is_parseable(field: str, parsed_value: str) -> str:
    """Return SQL that checks whether a field is missing or was parsed successfully."""
    return f"({missing(field)} OR {parsed_value} IS NOT NULL)"


def band(price: str) -> str:
    lower_edges = f"list_filter([2, 3, 4, 6, 10, 15, 20, 25, 30, 35], lambda edge: edge < {price})"
    return f"""(CASE
        WHEN {price} BETWEEN 1 AND 40 THEN chr(ascii('a') + len({lower_edges})::INT)
        WHEN {price} BETWEEN 41 AND 110 AND ({price} - 41) % 5 <= 4
            THEN chr(ascii('l') + floor(({price} - 41) / 5)::INT)
        WHEN {price} BETWEEN 111 AND 300 THEN 'z' END)"""
