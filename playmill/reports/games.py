"""Per-game reports and review trends over time.

Windows run over one row per game and day, so partition size is bounded by the number of days, not of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmill.functions.fields import parse_time
from playmill.functions.nulls import not_null
from playmill.functions.temporal import calendar_day, month_start, calendar_month_diff
from playmill.operators.ranking import top_per_group
from playmill.plans.per_game import max_per_id
from playmill.reports.measures import pooled_measures, review_totals


def _game_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-game range window from ``start`` to ``end`` calendar days relative to the row's ``review_day``."""
    return Window.partitionBy("app_id").orderBy("day_number").rangeBetween(start, end)


def _with_day_number(daily: DataFrame) -> DataFrame:
    return daily.withColumn("day_number", F.unix_date("review_day"))


def game_scorecard(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review metrics for each listed game, including its observed and store-reported approval."""
    store_ratios = max_per_id(games, "app_id", "positive_ratio").withColumnRenamed(
        "positive_ratio", "stated_ratio"
    )
    metrics = reviews.groupBy("app_id").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.count_if("is_recommended").alias("positive_count"),
        F.try_divide(
            100 * F.count_if("is_recommended"), F.count("is_recommended")
        ).alias("observed_ratio"),
        F.avg("hours").alias("avg_hours"),
        F.max("date").alias("last_review"),
    )
    return store_ratios.join(metrics, "app_id", "left").fillna(
        0, ["review_count", "reviewer_count", "positive_count"]
    )


def top_helpful_reviews(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return each game's most helpful positive and negative reviews, keeping the highest vote count of duplicates."""
    votes = (
        reviews.filter(not_null("app_id", "is_recommended", "review_id", "helpful"))
        .groupBy("app_id", "is_recommended", "review_id")
        .agg(F.max("helpful").alias("helpful"))
    )
    top_reviews = top_per_group(
        votes, ["app_id", "is_recommended"], [F.desc("helpful"), "review_id"], limit
    )
    return top_reviews.select(
        "app_id", "is_recommended", "place", "review_id", "helpful"
    )


def rolling_game_approval(reviews: DataFrame, recent_days: int = 30) -> DataFrame:
    """Compute each game's rolling and cumulative approval for every day it was reviewed."""
    daily = (
        reviews.filter(not_null("app_id", "date", "is_recommended"))
        .groupBy("app_id", calendar_day("date").alias("review_day"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if("is_recommended").alias("day_positive"),
        )
    )
    windows = {
        "recent": _game_day_window(1 - recent_days, 0),
        "total": _game_day_window(Window.unboundedPreceding, 0),
    }
    metrics = []
    for name, window in windows.items():
        count = F.sum("day_count").over(window)
        metrics += [
            count.alias(f"{name}_count"),
            (F.sum("day_positive").over(window) / count).alias(f"{name}_share"),
        ]
    return _with_day_number(daily).select("app_id", "review_day", "day_count", *metrics)


def negative_review_bursts(
    reviews: DataFrame, min_users: int = 5, factor: int = 10, baseline_days: int = 28
) -> DataFrame:
    """Find days when a game's negative reviewer count reaches ``min_users`` and ``factor`` times its trailing mean."""
    daily = (
        reviews.filter(~F.col("is_recommended"))
        .filter(not_null("app_id", "user_id", "date"))
        .groupBy("app_id", calendar_day("date").alias("review_day"))
        .agg(F.count_distinct("user_id").alias("negative_count"))
    )
    daily_count = F.col("negative_count")
    baseline_total = F.col("before")
    return (
        _with_day_number(daily)
        .withColumn(
            "before",
            F.coalesce(
                F.sum(daily_count).over(_game_day_window(-baseline_days, -1)), F.lit(0)
            ),
        )
        .filter(
            (daily_count >= min_users)
            & (daily_count * baseline_days >= factor * baseline_total)
        )
        .select(
            "app_id",
            "review_day",
            "negative_count",
            (baseline_total / baseline_days).alias("baseline"),
        )
    )


def reviews_by_game_age(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review volume, approval and playtime by calendar months since a game's earliest listed release."""
    releases = (
        games.groupBy("app_id")
        .agg(F.min(parse_time("date_release")).alias("released"))
        .dropna()
    )
    monthly = (
        reviews.filter(not_null("date"))
        .groupBy("app_id", month_start("date").alias("review_month"))
        .agg(*review_totals())
    )
    return (
        monthly.join(releases, "app_id")
        .groupBy(calendar_month_diff("review_month", "released").alias("age_months"))
        .agg(F.count("*").alias("game_count"), *pooled_measures())
    )
