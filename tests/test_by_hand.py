"""Test exact reports and data quality checks against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from playmill.quality import deliveries
from playmill.quality import queries as quality
from playmill.reports import queries as reports
from playmill.schemas import QUARANTINE
from playmill.sources.dataset import Dataset
from tests.comparing import assert_rows
from tests.datasets import write_dataset

JAN_1, JAN_30, JAN_31, FEB_1 = (
    datetime(2023, *day) for day in [(1, 1), (1, 30), (1, 31), (2, 1)]
)
JANUARY, FEBRUARY = JAN_1.date(), FEB_1.date()

LISTINGS = [
    (1, 80, 2.0, "2023-01-15"),
    (1, 90, 1.5, "2022-12-01"),
    (2, 50, 0.0, "2023-02-01"),
    (3, 70, 5.0, "soon"),
    (4, 10, None, None),
]
TABLES = {
    "games": [
        dict(
            zip(
                ["app_id", "positive_ratio", "price_final", "date_release"],
                row,
                strict=True,
            )
        )
        for row in LISTINGS
    ],
    "games_metadata": [
        (1, ["A", "B", "A"]),
        (2, ["A"]),
        (3, ["A", "B", None]),
        (9, []),
    ],
    "users": [(1, 0, 2), (1, 5, 3), (2, 100, 1), (3, None, None)],
    "recommendations": [
        (1, 5, 0, JAN_1, True, 1.0, 1, 1),
        (1, 0, 0, JAN_30, False, 3.0, 2, 2),
        (1, 2, 0, JAN_31, True, 8.0, 2, 3),
        (2, 1, 0, JAN_31, False, 2.0, 1, 4),
        (3, None, 0, FEB_1, True, 8.0, 1, 5),
        (7, 0, 0, None, None, None, 8, 5),
    ],
    "raw_games": [
        {"line_no": line_no, "app_id": app_id, "price_final": price}
        for line_no, (app_id, price) in enumerate(
            [
                ("1", "9"),
                ("1.0", "2"),
                ("2", "Free"),
                ("4", "NA"),
                ("5", "3"),
                ("x", "1"),
            ]
        )
    ],
    "raw_users": [
        (1, "1", "2", "3"),
        (2, "1", "2", "3"),
        (3, "01", "2", "3"),
        (4, "2", "NA", "3"),
        (5, "3", "12k", "3"),
    ],
}

EXPECTED = {
    reports.game_scorecard: [
        (1, 90, 3, 2, 2, 200 / 3, 4.0, JAN_31),
        (2, 50, 1, 1, 0, 0.0, 2.0, JAN_31),
        (3, 70, 1, 1, 1, 100.0, 8.0, FEB_1),
        (4, 10, 0, 0, 0, None, None, None),
    ],
    reports.top_helpful_reviews: [
        (1, True, 1, 1, 5),
        (1, True, 2, 3, 2),
        (1, False, 1, 2, 0),
        (2, False, 1, 4, 1),
    ],
    reports.rolling_game_approval: [
        (1, JANUARY, 1, 1, 1.0, 1, 1.0),
        (1, JAN_30.date(), 1, 2, 0.5, 2, 0.5),
        (1, JAN_31.date(), 1, 2, 0.5, 3, 2 / 3),
        (2, JAN_31.date(), 1, 1, 0.0, 1, 0.0),
        (3, FEBRUARY, 1, 1, 1.0, 1, 1.0),
    ],
    reports.reviews_by_game_age: [(1, 1, 3, 2 / 3, 4.0), (-1, 1, 1, 0.0, 2.0)],
    reports.latest_review_per_user_game: [
        (1, 1, 1, JAN_1, True, 1.0, 1, False),
        (2, 1, 3, JAN_31, True, 8.0, 2, True),
        (1, 2, 4, JAN_31, False, 2.0, 1, False),
        (1, 3, 5, FEB_1, True, 8.0, 1, False),
        (8, 7, 5, None, None, None, 1, False),
    ],
    reports.library_size_segments: [
        ("1-9", 1, 1, 3, 2 / 3, 11 / 3),
        ("100-999", 1, 1, 2, 0.5, 5.5),
        ("unknown", 1, 0, 0, None, None),
    ],
    reports.reviewer_cohort_retention: [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
    ],
    reports.price_tag_cube: [
        *(("band_tag", "a", tag, 1, 3, 2) for tag in "AB"),
        *(("band_tag", "d", tag, 1, 1, 1) for tag in "AB"),
        ("band_tag", None, "A", 1, 1, 0),
        ("band", "a", None, 1, 3, 2),
        ("band", "d", None, 1, 1, 1),
        ("band", None, None, 1, 1, 0),
        ("tag", None, "A", 3, 5, 3),
        ("tag", None, "B", 2, 4, 3),
        ("all", None, None, 3, 5, 3),
    ],
    reports.tag_monthly_trend: [
        ("A", JANUARY, 4, 1.0, 0, 3.5),
        ("B", JANUARY, 3, 0.75, 0, 4.0),
        ("A", FEBRUARY, 1, 1.0, 4, 8.0),
        ("B", FEBRUARY, 1, 1.0, 3, 8.0),
    ],
    reports.tag_cooccurrence: [("A", "B", 2, 1.0, 6.0)],
    reports.average_rank: [
        (1, 1.0, 1.0),
        (2, 3.0, 3.0),
        (3, 8.0, 4.5),
        (4, 2.0, 2.0),
        (5, 8.0, 4.5),
        (5, None, None),
    ],
    reports.hours_percentiles_per_game: [
        (1, 3, 2.0, 3.0, 5.5, 7.5),
        (2, 1, *[2.0] * 4),
        (3, 1, *[8.0] * 4),
    ],
    reports.approval_by_playtime_decile: [
        (1, 3, 2 / 3, 11 / 3),
        (4, 1, 0.0, 3.0),
        (7, 1, 1.0, 8.0),
    ],
    reports.spearman_correlation: [(6, 19.5, 1 - 117 / 210)],
    reports.game_level_correlation: [(3, 40 / math.sqrt(800 * 56 / 3), 0.5)],
    reports.tag_rating_hours_correlation: [("A", 3, 0.5), ("B", 2, -1.0)],
    quality.key_integrity_audit: [
        ("games.app_id", 5, 0, 4, 1, 2, None),
        ("users.user_id", 4, 0, 3, 1, 2, None),
        ("games_metadata.app_id", 4, 0, 4, 0, 1, 1),
        ("recommendations.review_id", 6, 0, 5, 1, 2, None),
        ("recommendations.app_id", 6, 0, 4, 1, 3, 1),
        ("recommendations.user_id", 6, 0, 3, 2, 3, 1),
    ],
    quality.user_review_reconciliation: [
        (2, 1, 2, "more"),
        (3, None, 0, "unstated"),
        (8, None, 1, "unknown_user"),
    ],
    quality.game_price_changes: [(2, "changed", 0.0, None), (5, "new", None, 3.0)],
}


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("few_rows"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, few_rows, query):
    assert_rows(query(spark, few_rows), EXPECTED[query])


def test_profiles_delivery_and_quarantines_removed_records(spark, warehouse, few_rows):
    profile_df = quality.delivery_profile(spark, few_rows).filter(
        "column_name = 'products'"
    )
    assert_rows(profile_df, [("raw_users", "products", 5, 1, 1, 2, 3)])
    removal_counts_df = deliveries.audit_cleaning_removals(
        warehouse, Dataset(spark, few_rows).delivery
    )
    assert_rows(
        removal_counts_df.filter("table_name = 'raw_users'"),
        [("raw_users", 5, 1, 1, 1, 2)],
    )
    assert_rows(
        warehouse.table(QUARANTINE, deliveries.CLEANING_REMOVALS)
        .read()
        .filter("table_name = 'raw_users'")
        .drop("table_name"),
        [
            ("duplicate", '{"user_id":"1","products":"2","reviews":"3"}', 1),
            ("incomplete", '{"user_id":"2","products":"NA","reviews":"3"}', 1),
            ("unconvertible", '{"user_id":"3","products":"12k","reviews":"3"}', 1),
        ],
    )


def test_bursts_and_top_games_require_at_least_five_reviews(spark, tmp_path):
    # Each tuple is (app_id, day in March, number of users who left a negative review that day).
    daily_negative_counts = [
        (1, 1, 14),
        (1, 29, 5),
        (2, 1, 15),
        (2, 29, 5),
        (2, 30, 5),
        (3, 1, 4),
    ]
    reviews = [
        {
            "app_id": app_id,
            "date": datetime(2023, 3, day),
            "user_id": user_id,
            "is_recommended": False,
            "hours": 1.0 * app_id,
        }
        for app_id, day, num_users in daily_negative_counts
        for user_id in range(num_users)
    ]
    path = write_dataset(
        tmp_path, recommendations=reviews, games_metadata=TABLES["games_metadata"]
    )
    bursts = [(1, 1, 14, 0.0), (1, 29, 5, 0.5), (2, 1, 15, 0.0), (2, 30, 5, 5 / 28)]
    assert_rows(
        reports.negative_review_bursts(spark, path),
        [(app_id, date(2023, 3, day), *rest) for app_id, day, *rest in bursts],
    )
    assert_rows(
        reports.top_games_per_tag(spark, path),
        [("A", 1, 2, 25, 2.0), ("A", 2, 1, 19, 1.0), ("B", 1, 1, 19, 1.0)],
    )
