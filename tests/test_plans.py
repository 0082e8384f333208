"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from playmill.quality import queries as quality
from playmill.reports import queries as reports
from playmill.steps import rows, summaries

SINGLE_PLAN_QUERIES = (
    summaries.playtime_per_rating,
    summaries.ordered_bands,
    summaries.playtime_per_tag,
    rows.winning_tag_lists,
    quality.clean_reviews,
    quality.delivery_profile,
    quality.key_integrity_audit,
    quality.user_review_reconciliation,
    reports.game_scorecard,
    reports.rolling_game_approval,
    reports.reviewer_cohort_retention,
    reports.price_tag_cube,
    reports.tag_monthly_trend,
    reports.tag_cooccurrence,
    reports.average_rank,
    reports.approx_hours_quantiles,
    reports.approx_reviewers_per_tag,
)


@pytest.fixture
def plan_of(spark, medium_data, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(spark, medium_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    plan_of, no_broadcast, query
):
    assert not re.search("Python|InPandas|InArrow|Cartesian|Broadcast", plan_of(query))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (summaries.playtime_per_rating, "hours:double"),
        (summaries.playtime_per_tag, "hours:double"),
        (summaries.reviews_per_band, "is_recommended:boolean"),
    ],
)
def test_marts_scan_reviews_once_with_column_pruning_and_partial_aggregation(
    plan_of, query, column
):
    above_scan, scan = plan_of(query).split("recommendations.parquet")
    assert f"ReadSchema: struct<app_id:bigint,{column}>" in scan.splitlines()[0]
    assert "partial_" in above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query", [reports.top_helpful_reviews, reports.top_games_per_tag]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query))


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of(reports.negative_review_bursts)
    )[1]
    assert (
        "EqualTo(is_recommended" in pushed_filters
        and "IsNotNull(date)" in pushed_filters
    )


def test_json_lines_are_parsed_once(plan_of):
    assert plan_of(rows.extracted_tag_lists).count("regexp_replace") == 1
