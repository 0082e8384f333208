"""Assertions that compare Spark results with expected rows or DuckDB query results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from playmill.sources.dataset import TABLES

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def collect_rows(df):
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=2e-9)
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows in any order, comparing doubles with a relative tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the columns, types and rows returned by running ``sql`` on the dataset."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, result.fetchall())


def fetch_sql_rows(sql, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()
