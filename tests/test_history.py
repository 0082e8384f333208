"""Tests of mart history against monthly snapshots, and of tag significance against a brute-force pairwise reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from playmill.plans import queries as jobs
from playmill.plans.duckdb_sql import marts_until
from playmill.reports import queries as reports
from tests.comparing import assert_rows, connect, fetch_sql_rows, collect_rows
from tests.datasets import write_dataset


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "empty_data"])
def test_backfilled_snapshots_match_marts_as_of_each_month(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    with connect(data_dir) as connection:
        months = connection.sql(
            "SELECT DISTINCT date_trunc('month', date)::DATE FROM recommendations"
        ).fetchall()
        expected = [
            row
            for (month,) in months
            if month
            for row in connection.sql(marts_until(month)).fetchall()
        ]
    assert_rows(jobs.backfill_mart_history(spark, data_dir), expected)


def reference_tag_tests(games):
    total = len(games)
    tie_term = sum(
        count**3 - count for count in Counter(hours for _, hours in games).values()
    )
    for tag in {tag for tags, _ in games for tag in tags} - {None}:
        tagged, untagged = (
            [hours for tags, hours in games if (tag in tags) == has_tag]
            for has_tag in (True, False)
        )
        if untagged:
            effect_size = (
                sum((x > y) + (x == y) / 2 for x in tagged for y in untagged)
                / len(tagged)
                / len(untagged)
            )
            variance = (total + 1 - tie_term / (total * (total - 1))) / (
                12 * len(tagged) * len(untagged)
            )
            yield tag, len(tagged), effect_size, (
                (effect_size - 0.5) / math.sqrt(variance) if variance else 0.0
            )


def test_tag_significance(spark, any_data):
    sql = """
    SELECT any_value(tags), round(avg(hours), 6) AS playtime FROM games_metadata JOIN recommendations USING (app_id)
    WHERE list_count(tags) > 0 GROUP BY app_id HAVING playtime IS NOT NULL
    """
    results = sorted(
        reference_tag_tests(fetch_sql_rows(sql, any_data)),
        key=lambda result: -abs(result[3]),
    )
    scaled_p_values = [
        math.erfc(abs(z) / math.sqrt(2)) * len(results) / rank
        for rank, (*_, z) in enumerate(results, start=1)
    ]
    expected = {
        tag: pytest.approx([*stats, min(scaled_p_values[i:])], abs=1e-4)
        for i, (tag, *stats) in enumerate(results)
    }
    assert {
        tag: stats
        for tag, *stats in collect_rows(
            reports.tag_playtime_significance(spark, any_data)
        )
    } == expected


def test_equal_playtimes_are_not_significant(spark, tmp_path):
    reviews = [{"app_id": app_id, "hours": 2.0} for app_id in range(3)]
    data_dir = write_dataset(
        tmp_path,
        recommendations=reviews,
        games_metadata=enumerate([["all", "one"], ["all"], ["all"]]),
    )
    assert_rows(
        reports.tag_playtime_significance(spark, data_dir),
        [("one", 1, 0.5, 0.0, 1.0)],
        tolerance=1e-6,
    )
