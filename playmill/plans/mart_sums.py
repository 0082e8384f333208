"""Marts expressed as additive aggregates, so that changed games can be updated without rescanning the rest.

Each game has a weight in every group it belongs to. When its reviews change, subtract the contribution of its old
totals from those groups and add the contribution of the new totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.plans import marts
from playmill.plans.per_game import explode_tags

TOTALS = ("review_count", "positive_count", "hours_sum", "hours_count")
SUMS = (
    "weight",
    "played_weight",
    "hours",
    "reviewed_games",
    "reviews",
    "positive_reviews",
)


@dataclass(frozen=True)
class AdditiveMart:
    """Definition of a mart computed from additive aggregates.

    Attributes:
        name: the mart's table name.
        weights: the weight of each ``app_id`` in each ``group``.
        hours: the expression for a review's hours.
        present: a function that projects the aggregated sums to the mart's output schema.
    """

    name: str
    weights: DataFrame
    hours: Column
    present: Callable[..., DataFrame]


def game_totals(reviews: DataFrame, hours: Column, *keys: str) -> DataFrame:
    """Aggregate reviews into ``TOTALS``, grouped by game and any additional ``keys``."""
    agg_exprs = [
        F.count("*"),
        F.count_if("is_recommended"),
        F.sum(hours),
        F.count(hours),
    ]
    total_cols = (
        expr.alias(name) for expr, name in zip(agg_exprs, TOTALS, strict=True)
    )
    return reviews.dropna(subset="app_id").groupBy("app_id", *keys).agg(*total_cols)


def add_up(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Sum ``columns``, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in columns]
    return rows.groupBy(keys).agg(*(F.sum(name).alias(name) for name in columns))


def initial_sums(weights: DataFrame) -> DataFrame:
    """Return each group's initial ``SUMS``: its total weight, with all review measures set to zero."""
    zeros = (
        F.lit(0).cast("double" if name == "hours" else "bigint").alias(name)
        for name in SUMS[1:]
    )
    return weights.groupBy("group").agg(F.sum("weight").alias("weight"), *zeros)


def compute_sum_deltas(weights: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Compute ``SUMS`` deltas per group and ``keys`` from game totals, subtracting rows whose ``sign`` is -1."""
    signed_weight = F.col("sign") * F.col("weight")
    mean_hours = F.try_divide("hours_sum", "hours_count")
    delta_exprs = [
        F.lit(0),
        F.when(mean_hours.isNotNull(), signed_weight),
        signed_weight * mean_hours,
        F.col("sign"),
        signed_weight * F.col("review_count"),
        signed_weight * F.col("positive_count"),
    ]
    delta_cols = (
        expr.alias(name) for expr, name in zip(delta_exprs, SUMS, strict=True)
    )
    return add_up(
        weights.join(totals, "app_id").select("group", *keys, *delta_cols), SUMS
    )


def hours_mart(games: DataFrame) -> AdditiveMart:
    """Define the additive hours mart for the given listings."""

    def project_output(sums: DataFrame, *keys: str) -> DataFrame:
        return sums.selectExpr(
            *keys, "group AS positive_ratio", "hours / weight AS avg_hours"
        )

    weights = games.groupBy("app_id", F.col("positive_ratio").alias("group")).agg(
        F.count("*").alias("weight")
    )
    return AdditiveMart(marts.HOURS_MART, weights, F.col("hours"), project_output)


def price_mart(games: DataFrame) -> AdditiveMart:
    """Define the additive price mart for the given listings."""

    def project_output(sums: DataFrame, *keys: str) -> DataFrame:
        return sums.filter("reviewed_games > 0").selectExpr(
            *keys,
            "group AS price_category",
            "reviewed_games AS game_count",
            "reviews AS total_reviews_count",
            "positive_reviews AS positive_reviews_count",
        )

    weights = marts.listing_pairs(games).toDF("app_id", "group", "weight")
    return AdditiveMart(marts.PRICE_MART, weights, F.col("hours"), project_output)


def tags_mart(metadata: DataFrame) -> AdditiveMart:
    """Define the additive tag mart for the given tag lists, rounding each review's hours to match the core layer."""

    def project_output(sums: DataFrame, *keys: str) -> DataFrame:
        mean = "try_divide(hours, played_weight) AS avg_hours"
        return sums.selectExpr(*keys, "group AS tag", "weight AS game_count", mean)

    occurrences = explode_tags(metadata).groupBy("app_id", F.col("tag").alias("group"))
    return AdditiveMart(
        marts.TAGS_MART,
        occurrences.agg(F.count("app_id").alias("weight")),
        F.rint("hours"),
        project_output,
    )
