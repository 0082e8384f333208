"""Two-stage review aggregation: additive totals computed before a join, and the measures derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def review_totals() -> list[Column]:
    """Return additive count and sum expressions for pre-aggregating reviews."""
    return [
        F.count("*").alias("review_count"),
        F.count("is_recommended").alias("verdict_count"),
        F.count_if("is_recommended").alias("positive_count"),
        F.count("hours").alias("hours_count"),
        F.sum("hours").alias("hours_sum"),
    ]


def pooled_measures() -> list[Column]:
    """Return aggregate expressions over ``review_totals`` that weight every review equally."""
    return [
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("review_count"),
        F.try_divide(F.sum("positive_count"), F.sum("verdict_count")).alias(
            "positive_share"
        ),
        F.try_divide(F.sum("hours_sum"), F.sum("hours_count")).alias("avg_hours"),
    ]
