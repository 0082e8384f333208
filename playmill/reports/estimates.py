"""Approximate reports with documented error bounds, built on bounded-size sketches merged before each shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.functions.numbers import clip
from playmill.functions.temporal import calendar_day, month_start
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import max_per_id, explode_tags, tag_sets
from playmill.session import create_local_dataframe

REVIEWER_SKETCHES = "monthly_reviewer_sketches"

# 2**14 HyperLogLog buckets take at most 16 KB and give a standard error below 1%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_GRID_STEPS = 256


def _reviewer_sketch_aggregates() -> list[Column]:
    return [
        F.count("*").alias("review_count"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("reviewers"),
    ]


def _merged_sketch_aggregates() -> list[Column]:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("reviewers"))
    return [
        F.sum("review_count").alias("review_count"),
        estimate.alias("approx_reviewers"),
    ]


def approx_reviewers_per_tag(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per tag by merging per-game HyperLogLog sketches."""
    per_game = (
        reviews.filter(not_null("user_id"))
        .groupBy("app_id")
        .agg(*_reviewer_sketch_aggregates())
    )
    return (
        explode_tags(per_game.join(tag_sets(metadata), "app_id"))
        .groupBy("tag")
        .agg(*_merged_sketch_aggregates())
    )


def monthly_reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Return the review count and a HyperLogLog sketch of reviewers for each month."""
    dated_reviews = reviews.filter(not_null("user_id", "date"))
    return dated_reviews.groupBy(month_start("date").alias("review_month")).agg(
        *_reviewer_sketch_aggregates()
    )


def roll_up_reviewers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into review counts and estimated distinct reviewers by month, year and overall."""
    month_str = F.col("review_month").cast("string")
    level = (
        F.when(F.col("month").isNotNull(), "month")
        .when(F.col("year").isNotNull(), "year")
        .otherwise("all")
    )
    return (
        sketches.withColumn("year", F.substring_index(month_str, "-", 1))
        .withColumn("month", F.substring_index(month_str, "-", 2))
        .rollup("year", "month")
        .agg(*_merged_sketch_aggregates())
        .select(
            level.alias("level"),
            F.coalesce("month", "year", F.lit("all")).alias("period"),
            "review_count",
            "approx_reviewers",
        )
    )


def approx_hours_quantiles(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of playtime for each approval percentage."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    ratios = max_per_id(games, "app_id", "positive_ratio").dropna()
    return (
        lookup_join(reviews.select("app_id", "hours").dropna(), ratios, "app_id")
        .groupBy("positive_ratio")
        .agg(
            F.count("*").alias("review_count"),
            F.percentile_approx(
                "hours", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("quantiles")
    )


def approx_most_reviewed_games(
    reviews: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the games with at least ``min_share`` of a year's reviews.

    Despite the name, the counts are exact. Partial aggregation already reduces the shuffle to one row per game,
    year and task, and a sketch would save little beyond that.
    """
    dated_reviews = reviews.filter(not_null("app_id", "date")).withColumn(
        "review_year", F.year(calendar_day("date"))
    )
    per_game = dated_reviews.groupBy("review_year", "app_id").agg(
        F.count("*").alias("approx_count")
    )
    per_year = per_game.groupBy("review_year").agg(
        F.sum("approx_count").alias("year_total")
    )
    # Safe to broadcast: there is only one row per year.
    with_year_totals = per_game.join(F.broadcast(per_year), "review_year")
    return with_year_totals.filter(
        F.col("approx_count") >= min_share * F.col("year_total")
    )


def _bucket_by_quantile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its quantile bucket index. Each cut point gets its own bucket to preserve ties.

    Cut points are computed per null pattern, so buckets stay small over the non-null rows of any column pair.
    """
    # Adding 0.0 normalizes -0.0, which Bucketizer would otherwise treat as distinct from 0.0.
    normalized = df.select(*((F.col(name) + 0.0).alias(name) for name in columns))
    probabilities = F.expr(
        f"array({', '.join(f'{step} / {_GRID_STEPS}' for step in range(1, _GRID_STEPS))})"
    )
    quantile_aggs = [
        F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
        for name in columns
    ]
    quantile_rows = (
        normalized.groupBy(*map(F.isnull, columns))
        .agg(*quantile_aggs)
        .take(2 ** len(columns))
    )
    splits = []
    for name in columns:
        cut_points = {cut for row in quantile_rows for cut in row[name] or ()} or {0.0}
        splits.append(
            sorted(
                {
                    -math.inf,
                    *cut_points,
                    *(math.nextafter(cut, math.inf) for cut in cut_points),
                    math.inf,
                }
            )
        )
    bucket_cols = [f"{name}_cell" for name in columns]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=columns, outputCols=bucket_cols
    )
    return bucketizer.transform(normalized).select(bucket_cols).toDF(*columns)


def approx_rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the tie-corrected Spearman correlation of each column pair over the ``n`` rows where both are non-null.

    It is computed from a contingency table of quantile buckets, whose size doesn't grow with the row count. A bucket
    with more than one distinct value holds at most 0.6% of the rows, which keeps the error below 0.02.
    """
    pairs = list(combinations(columns, 2))
    buckets = _bucket_by_quantile(df, columns).select(
        F.posexplode(F.array(*(F.array(*pair) for pair in pairs))).alias("pair", "cell")
    )
    crosstab = (
        buckets.selectExpr("pair", "cell[0] AS x", "cell[1] AS y")
        .dropna()
        .groupBy("pair", "x", "y")
        .count()
    )

    def centered_rank(axis: str) -> Column:
        count_at_or_below = F.sum("count").over(
            Window.partitionBy("pair").orderBy(axis)
        )
        count_at_or_above = F.sum("count").over(
            Window.partitionBy("pair").orderBy(F.desc(axis))
        )
        return (count_at_or_below - count_at_or_above) / 2

    x = F.col("x_rank")
    y = F.col("y_rank")
    count = F.col("count")
    coefficient = F.try_divide(
        F.sum(count * x * y), F.sqrt(F.sum(count * x * x) * F.sum(count * y * y))
    )
    all_pairs = create_local_dataframe(df.sparkSession, pair=range(len(pairs)))
    pair_names = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    return (
        crosstab.withColumns(
            {"x_rank": centered_rank("x"), "y_rank": centered_rank("y")}
        )
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(pair_names[0].alias("column_a"), pair_names[1].alias("column_b"))
        .agg(
            F.coalesce(F.sum(count), F.lit(0)).alias("n"),
            clip(coefficient, -1.0, 1.0).alias("approx_corr"),
        )
    )
