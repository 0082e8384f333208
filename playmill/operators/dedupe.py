"""Deduplicate rows by key, based on arrival order.

These use aggregations rather than windows, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.operators import screening


def _deduplicate_by_key(
    df: DataFrame, key: str, order_by: str, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    columns = [name for name in df.columns if name != order_by]
    return (
        df.groupBy(key)
        .agg(agg_func(F.struct(*columns), order_by).alias("chosen"))
        .select("chosen.*")
    )


def first_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key, dropping that column."""
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, dropping that column."""
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def mark_duplicates_by_key(validated: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the first accepted row for each key and count later ones as duplicates. ``order_by`` must be unique."""
    columns = [name for name in validated.columns if name != order_by]
    excluded_row_id = F.when(
        F.col(screening.OUTCOME) != screening.LOADED, F.col(order_by)
    )
    return (
        validated.groupBy(key, excluded_row_id)
        .agg(
            F.min_by(F.struct(*columns), order_by).alias("chosen"),
            F.count("*").alias(screening.COPIES),
        )
        .select("chosen.*", screening.COPIES)
    )
