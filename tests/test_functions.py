"""Tests for string parsing, assignment casts, price bands and date/time functions."""

from __future__ import annotations

import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    VarcharType,
)

from playmill.functions import fields, temporal
from playmill.functions.assignment import assign
from playmill.functions.bands import price_band
from playmill.functions.text import equals_ignoring_case, is_add_on
from tests.comparing import collect_rows
from tests.datasets import MAX_BIGINT, create_df

NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,20}(\.[09]{0,24})?(e[+-]?[0-9]{1,2})? ?", fullmatch=True
)


def assert_maps(spark, column_fn, input_type, cases):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert dict(collect_rows(input_df.select("value", column_fn("value")))) == cases


def test_is_missing_matches_only_exact_null_tokens(spark):
    cases = dict.fromkeys([None, "", "NA", "#N/A N/A", "-1.#QNAN"], True)
    cases |= dict.fromkeys([" ", " NA", "na", "0"], False)
    assert_maps(spark, fields.is_missing, "string", cases)


def test_parse_number(spark):
    cases = {
        "+7": 7.0,
        "007": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        " 1.25e2 ": 125.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1e999",
        "Infinity",
        "NaN",
        "1d",
        "0x10",
        "1,204",
        "3..5",
        "-",
        ".",
        "7\n",
        "\t7",
        "٣",
        None,
    ]
    assert_maps(spark, fields.parse_number, "string", cases | dict.fromkeys(invalid))


def test_parse_integer_preserves_precision(spark):
    cases = {"12.0": 12, " +007 ": 7, "1.25e2": 125, "-.0": 0, "0e999999999": 0}
    cases |= {f"{MAX_BIGINT}.000": MAX_BIGINT, f"{-MAX_BIGINT - 1}": -MAX_BIGINT - 1}
    invalid = [
        "1.5",
        "1.0000000000000000000000001",
        "1e-99999999",
        f"{MAX_BIGINT + 1}",
        "1e19",
        "12k",
    ]
    assert_maps(spark, fields.parse_integer, "string", cases | dict.fromkeys(invalid))


def test_parse_integer_truncates_toward_zero_before_range_check(spark):
    cases = {
        " 12.7 ": 12,
        "-12.7": -12,
        "-.9": 0,
        "0." + "9" * 30: 0,
        "2147483647.9": 2**31 - 1,
        "1e-99999999": 0,
    }
    parse = partial(fields.parse_integer, data_type=IntegerType(), cut_fraction=True)
    assert_maps(spark, parse, "string", cases | {"2147483648": None, "3e9": None})


@given(texts=st.lists(NUMERIC_STRINGS, min_size=100, max_size=100))
def test_parse_integer_matches_exact_arithmetic(spark, texts):
    exact = {
        text: Fraction(text) if re.match(r" ?[+-]?\.?[0-9]", text) else None
        for text in texts
    }
    in_range = {
        text: value
        for text, value in exact.items()
        if value is not None and -MAX_BIGINT - 2 < value < MAX_BIGINT + 1
    }
    truncated = dict.fromkeys(exact) | {
        text: math.trunc(value) for text, value in in_range.items()
    }
    assert_maps(
        spark, partial(fields.parse_integer, cut_fraction=True), "string", truncated
    )
    integral = dict.fromkeys(exact) | {
        text: int(value) for text, value in in_range.items() if value.denominator == 1
    }
    assert_maps(spark, fields.parse_integer, "string", integral)


def test_parse_flag(spark):
    cases = dict.fromkeys(["true", " T ", "Yes", "y", "1"], True) | dict.fromkeys(
        ["False", "f", "NO", "n", "0"], False
    )
    assert_maps(
        spark,
        fields.parse_flag,
        "string",
        cases | dict.fromkeys(["", "junk", "yeſ", "01", None]),
    )


def test_parse_time(spark):
    cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "1969-12-31T23:59:59.999": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-30",
        "2023",
        "2023-1-1",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00",
        "2023-01-01T10:00:00Z",
    ]
    assert_maps(
        spark,
        fields.parse_time,
        "string",
        cases | dict.fromkeys([*invalid, "2023-01-01 23:59:60"]),
    )


def test_integer_cast_rounds_half_to_even(spark):
    cases = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        2.7: 3,
        -1.5: -2,
        2147483647.4: 2**31 - 1,
        2147483647.5: None,
        None: None,
    }
    assert_maps(
        spark,
        partial(assign, source=DoubleType(), target=IntegerType()),
        "double",
        cases,
    )


def test_decimal_cast_uses_shortest_round_trip_representation(spark):
    prices = [2.01, 0.1 + 0.2, 2.82879384806159e17, 2.0**60, 9.999999999999998e19]
    cases = {price: Decimal(repr(price)) for price in prices} | {
        1e20: None,
        5e-19: Decimal("1e-18"),
        None: None,
    }
    assert_maps(
        spark,
        partial(assign, source=DoubleType(), target=DecimalType(38, 18)),
        "double",
        cases,
    )


def test_varchar_cast_counts_code_points_and_never_truncates(spark):
    cases = {"\U0001f419" * 5: "\U0001f419" * 5, "NA": "NA", "five  ": None}
    assert_maps(
        spark,
        partial(assign, source=StringType(), target=VarcharType(5)),
        "string",
        cases,
    )
    cast_boolean_to_varchar = partial(
        assign, source=BooleanType(), target=VarcharType(5)
    )
    assert_maps(spark, cast_boolean_to_varchar, "boolean", {False: "false", None: None})


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(TypeError):
        fields.parse_field("value", DecimalType())


def test_price_bands_have_shared_boundaries_and_gaps(spark):
    cases = {
        1.0: "a",
        2.0: "a",
        2.01: "b",
        40.0: "k",
        41.0: "l",
        110.0: "y",
        111.0: "z",
        300.0: "z",
    }
    assert_maps(
        spark,
        price_band,
        "double",
        cases | dict.fromkeys([0.0, 0.99, 40.5, 45.99, 300.01, None]),
    )


def test_is_add_on_ignores_case_for_ascii_only(spark):
    cases = {
        "A DLC": True,
        "handlcraft": True,
        "x\nSOUNDtrack": True,
        "Soundtrac\N{KELVIN SIGN}": False,
        "ＤＬＣ": False,
    }
    assert_maps(spark, is_add_on, "string", cases | {None: False})


def test_equals_ignoring_case_requires_full_match(spark):
    cases = {"TRUE": True, " true": False, "true\n": False, None: None}
    assert_maps(spark, partial(equals_ignoring_case, word="true"), "string", cases)


def test_temporal_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2021, 3, 14, 2, 30, 0, 750_000)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    truncated = {ts: ts.replace(microsecond=0) for ts in (in_dst_gap, pre_epoch)}
    assert_maps(spark, temporal.whole_seconds, "timestamp_ntz", truncated)
    assert_maps(
        spark,
        temporal.timestamp_text,
        "timestamp_ntz",
        {ts: str(value) for ts, value in truncated.items()},
    )
    assert_maps(
        spark,
        temporal.week_start,
        "timestamp_ntz",
        {in_dst_gap: date(2021, 3, 8), pre_epoch: date(1969, 12, 29)},
    )
