"""Tests for JDBC reads and writes, using a Derby database embedded in the Spark process."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from playmill.errors import LoadMismatchError
from playmill.schemas import METADATA, REVIEWS, USERS
from playmill.sources import jdbc
from playmill.sources.jdbc import Database, append_rows, bulk_load, read_query
from tests.comparing import assert_rows
from tests.datasets import MAX_BIGINT, create_df

DATABASE = Database("jdbc:derby:memory:tests;create=true", max_connections=4)


def test_bulk_load_overwrites_previous_load(spark):
    review = (
        MAX_BIGINT,
        1,
        2,
        datetime(2021, 3, 14, 2, 30, 0, 999_999),
        False,
        0.1 + 0.2,
        3,
        4,
    )
    for _ in range(2):
        assert (
            bulk_load(
                create_df(spark, REVIEWS, [review, review, {}]),
                DATABASE,
                "reviews",
                REVIEWS,
            )
            == 3
        )
    actual_df = read_query(spark, DATABASE, "SELECT * FROM reviews")
    expected_review = (*review[:3], datetime(2021, 3, 14, 2, 30), *review[4:])
    assert actual_df.schema.simpleString() == REVIEWS.simpleString()
    assert_rows(actual_df, [expected_review, expected_review, (None,) * 8])


@pytest.mark.parametrize(
    "ids",
    [
        [None, None],
        [5, 5, None],
        [-MAX_BIGINT - 1, -1, 0, 0, 1, MAX_BIGINT, None],
        list(range(50)),
    ],
)
def test_partitioned_read_returns_each_row_exactly_once(spark, ids):
    users = [(user_id, 1, None) for user_id in ids]
    bulk_load(create_df(spark, USERS, users), DATABASE, "accounts", USERS)
    actual_df = read_query(
        spark, DATABASE, "SELECT * FROM accounts", split_by="user_id"
    )
    assert actual_df.rdd.getNumPartitions() == (4 if len(ids) > 4 else 1)
    assert_rows(actual_df, users)


def test_bulk_load_applies_target_schema_and_raises_on_oversized_value(spark):
    target_schema = StructType.fromDDL(
        "title varchar(3), day date, price decimal(10,2)"
    )
    df = create_df(
        spark,
        "title string, day string, price double",
        [("abc", "2020-01-31", 2.01), ("abcd", None, None)],
    )
    bulk_load(df.limit(1), DATABASE, "titles", target_schema)
    assert_rows(
        read_query(spark, DATABASE, "SELECT * FROM titles"),
        [("abc", date(2020, 1, 31), Decimal("2.01"))],
    )
    with pytest.raises(Exception, match="truncation"):
        bulk_load(df, DATABASE, "titles", target_schema)


def test_append_rows_creates_table_then_appends(spark):
    for _ in range(2):
        append_rows(create_df(spark, USERS, [(1, 2, None)]), DATABASE, "appended")
    assert_rows(
        read_query(spark, DATABASE, "SELECT * FROM appended"), [(1, 2, None)] * 2
    )


def test_arrays_are_stored_as_json(spark):
    bulk_load(
        create_df(spark, METADATA, [(1, ["a", None])]), DATABASE, "tags", METADATA
    )
    assert_rows(read_query(spark, DATABASE, "SELECT * FROM tags"), [(1, '["a",null]')])


def test_bulk_load_retries_then_raises_on_row_count_mismatch(spark, monkeypatch):
    counts = iter([2, 1, 2, 2])
    monkeypatch.setattr(
        jdbc, "read_query", lambda *_: create_df(spark, "rows int", [(next(counts),)])
    )
    users_df = create_df(spark, USERS, [(1, 2, 3)])
    assert bulk_load(users_df, DATABASE, "accounts", USERS) == 1
    with pytest.raises(LoadMismatchError):
        bulk_load(users_df, DATABASE, "accounts", USERS)


def test_database_reads_session_config_and_hides_password_in_repr(spark, configure):
    # This is a dummy password used only for the test.
    configure("spark.playmill.jdbc.url", "jdbc:derby:memory:named")
    configure("spark.playmill.jdbc.password", "made-up")
    database = Database.from_settings(spark)
    assert database == Database("jdbc:derby:memory:named", {"password": "made-up"})
    assert "made-up" not in repr(database)
