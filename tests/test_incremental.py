"""Tests for incremental loads, including idempotency and recovery after an interruption."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playmill.functions.temporal import month_start
from playmill.operators.merge import MergeReport
from playmill.operators.screening import LOAD_ID
from playmill.plans import incremental
from playmill.plans.marts import HOURS_MART
from playmill.schemas import GAMES, MART, METADATA, REVIEWS, STAGING, text_columns
from playmill.sources import tables
from playmill.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.datasets import create_df
from tests.measuring import measured

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))

# Each row is (review_id, date, hours).
EXISTING_ROWS = [
    (1, JANUARY, 1.0),
    (1, JANUARY, 1.0),
    (None, JANUARY, 2.0),
    (2, FEBRUARY, 3.0),
    (3, MARCH, 4.0),
]
EXISTING_ROWS += [(4, None, 5.0)]
INCOMING_ROWS = [
    ("1", "2023-01-09", "6"),
    ("2", "2023-01-09", "7"),
    ("5", "soon", "8"),
    ("5", "2023-01-09", ""),
]
INCOMING_ROWS += [("3", "", "bad")]
MERGED_ROWS = [
    (1, JANUARY, 6.0),
    (None, JANUARY, 2.0),
    (2, JANUARY, 7.0),
    (3, MARCH, 4.0),
]
MERGED_ROWS += [(4, None, 5.0), (5, JANUARY, None)]


@pytest.fixture
def received(spark, warehouse):
    """Seed the review store and return the valid rows of an incoming delivery."""
    existing_rows = [
        {
            "review_id": key,
            "date": day and datetime(day.year, day.month, 15),
            "hours": hours,
        }
        for key, day, hours in EXISTING_ROWS
    ]
    incremental.create_review_store(warehouse, create_df(spark, REVIEWS, existing_rows))
    records = [
        ("1", "0", "0", day, "true", hours, "1", key, position)
        for position, (key, day, hours) in enumerate(INCOMING_ROWS)
    ]
    raw_df = create_df(
        spark, text_columns(REVIEWS.names).add("position", "long"), records
    )
    return incremental.ingest_reviews(warehouse, raw_df, "d1")


def read_stored_reviews(warehouse):
    return (
        incremental.review_store(warehouse)
        .read()
        .select("review_id", month_start("date"), "hours")
    )


def get_partition_files(warehouse, month):
    return {
        path
        for path in read_stored_reviews(warehouse).inputFiles()
        if f"month-{month}" in path
    }


def test_merge_rewrites_only_affected_partitions(warehouse, received):
    original_files = get_partition_files(warehouse, MARCH)
    assert incremental.merge_reviews(warehouse, received) == MergeReport(
        inserted=1, replaced=2
    )
    assert_rows(read_stored_reviews(warehouse), MERGED_ROWS)
    assert incremental.merge_reviews(warehouse, received) == MergeReport(
        inserted=0, replaced=3
    )
    assert_rows(read_stored_reviews(warehouse), MERGED_ROWS)
    assert original_files and get_partition_files(warehouse, MARCH) == original_files
    assert warehouse.table(STAGING, "review_deliveries").quarantine().count() == 1


def test_large_merge_shuffles_full_rows_only_for_write(spark, warehouse, no_broadcast):
    def build_reviews(ids_df, hours):
        exprs = [
            "xxhash64(id)",
            "hash(id)",
            "0",
            "TIMESTAMP_NTZ'2023-01-15'",
            "true",
            f"{hours}D",
            "xxhash64(-id)",
        ]
        return ids_df.selectExpr(*exprs, "id").toDF(*REVIEWS.names)

    incremental.create_review_store(warehouse, build_reviews(spark.range(40_000), 1))
    delivery_df = build_reviews(spark.range(39_800, 60_000), 2).union(
        build_reviews(spark.range(39_900, 40_100), 3)
    )
    with measured(spark) as metrics:
        report = incremental.merge_reviews(
            warehouse, delivery_df.withColumn("position", F.col("hours").cast("long"))
        )
    assert report == MergeReport(inserted=20_000, replaced=200)
    assert_rows(
        read_stored_reviews(warehouse).groupBy("hours").count(),
        [(1.0, 39_800), (2.0, 20_000), (3.0, 200)],
    )
    assert sum(metrics.shuffled_bytes) < 1.6 * max(metrics.shuffled_bytes)
    assert all(
        path.endswith(".zstd.parquet")
        for path in get_partition_files(warehouse, JANUARY)
    )


@pytest.mark.parametrize("copies", [0, 2000])
def test_merge_parallelism_scales_with_key_count(
    spark, warehouse, no_broadcast, monkeypatch, copies
):
    monkeypatch.setattr("playmill.operators.skew.KEYS_PER_TASK", 200, raising=False)
    num_tasks = spark.sparkContext.defaultParallelism + 20
    keys = [*range(200 * num_tasks), *[7] * copies, None]
    existing_df = create_df(
        spark, REVIEWS, [{"review_id": key, "hours": 1.0} for key in keys]
    ).coalesce(2)
    incremental.create_review_store(warehouse, existing_df)
    updates = [
        *({"review_id": key, "hours": 2.0} for key in keys),
        {"review_id": 7, "hours": 3.0},
    ]
    delivery_df = (
        create_df(spark, REVIEWS, updates)
        .coalesce(2)
        .withColumn("position", F.col("hours").cast("long"))
    )
    with measured(spark) as metrics:
        assert incremental.merge_reviews(warehouse, delivery_df) == MergeReport(
            inserted=0, replaced=200 * num_tasks
        )
    # One stage counts the incoming IDs, and another matches them against the existing IDs.
    assert sum(count >= num_tasks for count in metrics.tasks) >= 2
    assert_rows(
        read_stored_reviews(warehouse).groupBy("hours").count(),
        [(1.0, 1), (2.0, 200 * num_tasks - 1), (3.0, 1)],
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_merge_is_exact_regardless_of_key_filter_saturation(
    spark, warehouse, received, no_broadcast, monkeypatch, words
):
    monkeypatch.setattr("playmill.operators.sifting.MAX_FILTER_WORDS", words)
    keys = range(100, 400)
    incremental.create_review_store(
        warehouse, create_df(spark, REVIEWS, [{"review_id": key} for key in keys])
    )
    updates_df = create_df(
        spark,
        REVIEWS,
        [{"review_id": key, "hours": hours} for key in keys for hours in (2.0, 1.0)],
    )
    delivery_df = received.unionByName(
        updates_df.withColumn("position", F.col("hours").cast("long"))
    )
    assert incremental.merge_reviews(warehouse, delivery_df) == MergeReport(
        inserted=1, replaced=302
    )
    assert_rows(
        read_stored_reviews(warehouse),
        [*MERGED_ROWS, *((key, None, 2.0) for key in keys)],
    )


def test_merge_handles_delivery_with_only_a_new_partition(warehouse, received):
    april_df = received.filter("review_id = 5").withColumn(
        "date", F.lit("2023-04-02").cast("timestamp_ntz")
    )
    assert incremental.merge_reviews(warehouse, april_df) == MergeReport(
        inserted=1, replaced=0
    )
    assert_rows(
        read_stored_reviews(warehouse), [*EXISTING_ROWS, (5, date(2023, 4, 1), None)]
    )


def test_merge_recovers_from_interrupted_partition_swap(
    spark, warehouse, received, monkeypatch
):
    original_swap_in = tables._swap_in

    def truncate_january_and_fail(df, path, *partition_by):
        if partition_by != (LOAD_ID,):
            return original_swap_in(df, path, *partition_by)
        create_df(spark, REVIEWS, []).write.mode("overwrite").parquet(
            f"{path}/{LOAD_ID}=month-{JANUARY}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "_swap_in", truncate_january_and_fail)
        incremental.merge_reviews(warehouse, received)
    restarted_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    incremental.merge_reviews(restarted_warehouse, received)
    assert_rows(read_stored_reviews(restarted_warehouse), MERGED_ROWS)


def test_appends_only_first_record_per_new_review_id(warehouse, received):
    original_files = get_partition_files(warehouse, JANUARY)
    appended_df = incremental.append_unseen_reviews(warehouse, received)
    expected_counts = [(JANUARY, 3, 0), (FEBRUARY, 1, 0), (MARCH, 1, 0), (None, 2, 1)]
    assert_rows(incremental.monthly_counts(warehouse, appended_df), expected_counts)
    assert incremental.append_unseen_reviews(warehouse, received).isEmpty()
    assert_rows(read_stored_reviews(warehouse), [*EXISTING_ROWS, (5, None, 8.0)])
    assert get_partition_files(warehouse, JANUARY) == original_files


def test_add_tag_lists_does_not_overwrite_existing_games(spark, warehouse):
    table = warehouse.table(STAGING, "metadata")
    table.replace(create_df(spark, METADATA, [(1, [])]))
    lines = [
        '{"app_id": 1, "tags": ["a"]}',
        '{"app_id": 2, "tags": ["b"]}',
        '{"app_id": 2, "tags": ["c"]}',
        "{",
    ]
    lines_df = create_df(spark, "position int, line string", enumerate(lines))
    reports = [
        incremental.add_tag_lists(warehouse, lines_df, delivery_id="d1")
        for _ in range(2)
    ]
    assert [(report.rows_submitted, report.rows_loaded) for report in reports] == [
        (3, 1),
        (3, 0),
    ]
    assert_rows(table.read(), [(1, []), (2, ["b"])])
    assert table.quarantine().count() == 1

    new_lines_df = create_df(
        spark, "position int, line string", [(1, '{"app_id": 3, "tags": []}')]
    )
    incremental.add_tag_lists(warehouse, new_lines_df, delivery_id="d1")
    assert_rows(table.read(), [(1, []), (2, ["b"]), (3, [])])


def test_hours_mart_skips_already_processed_deliveries(spark, warehouse):
    games_df = create_df(
        spark,
        GAMES,
        [{"app_id": 1, "positive_ratio": 90}, {"app_id": 2, "positive_ratio": 10}],
    )
    first_df = create_df(
        spark, "app_id long, hours double", [(1, 1.0), (1, 2.0), (2, None)]
    )
    second_df = create_df(spark, "app_id long, hours double", [(1, 6.0)])
    failing_df = spark.range(1).selectExpr(
        "id AS app_id", "double(raise_error('read again')) AS hours"
    )
    for deliveries in (
        {"first": first_df},
        {"first": failing_df, "second": second_df},
        {"second": failing_df},
    ):
        incremental.update_hours_mart(warehouse, games_df, deliveries)
    assert_rows(warehouse.table(MART, HOURS_MART).read(), [(90, 3.0), (10, 0.0)])
