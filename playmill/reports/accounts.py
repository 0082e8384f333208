"""Reports on user review activity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.bands import Band, band_label
from playmill.functions.nulls import not_null
from playmill.functions.temporal import month_start, calendar_month_diff
from playmill.plans.per_game import max_per_id
from playmill.reports.measures import pooled_measures, review_totals

LIBRARY_SIZES = (
    Band("0", 0, 0),
    Band("1-9", 1, 9),
    Band("10-99", 10, 99),
    Band("100-999", 100, 999),
    Band("1000+", 1000, math.inf),
)


def latest_review_per_user_game(reviews: DataFrame) -> DataFrame:
    """Return the latest review per user and game, so that each user counts once per game.

    Reviews are ranked by ``date``, ``review_id``, ``hours`` and ``is_recommended``, all descending with nulls last.
    """
    verdict_changed = F.coalesce(
        F.min("is_recommended") != F.max("is_recommended"), F.lit(False)
    )
    return (
        reviews.filter(not_null("user_id", "app_id"))
        .groupBy("user_id", "app_id")
        .agg(
            F.max(F.struct("date", "review_id", "hours", "is_recommended")).alias(
                "latest"
            ),
            F.count("*").alias("version_count"),
            verdict_changed.alias("verdict_changed"),
        )
        .select(
            "user_id",
            "app_id",
            "latest.review_id",
            "latest.date",
            "latest.is_recommended",
            "latest.hours",
            "version_count",
            "verdict_changed",
        )
    )


def library_size_segments(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Segment users by game library size and aggregate review and playtime metrics per segment."""
    segment = F.coalesce(band_label("products", LIBRARY_SIZES), F.lit("unknown"))
    return (
        max_per_id(users, "user_id", "products")
        .join(reviews.groupBy("user_id").agg(*review_totals()), "user_id", "left")
        .groupBy(segment.alias("segment"))
        .agg(
            F.count("*").alias("user_count"),
            F.count("review_count").alias("reviewer_count"),
            *pooled_measures(),
        )
    )


def reviewer_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly reviewer retention, with cohorts defined by each user's first review month."""
    active_months = (
        reviews.filter(not_null("user_id", "date"))
        .select("user_id", month_start("date").alias("active_month"))
        .distinct()
    )
    # Every user is active in their first month, so a cohort's maximum active user count is its size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("active_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_month_diff("active_month", "cohort_month").alias("month_offset"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
