"""Rank correlation between two numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.functions.numbers import clip
from playmill.operators.ranking import mean_position, with_positions
from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join


def with_rank_pair(
    df: DataFrame, x: str, y: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``x_rank`` and ``y_rank``: each column's average rank among its own non-null values in the group.

    Both columns are ranked in one pass over the rows. Group keys must not be null.
    """
    # Each axis keeps a column of its own type, so integers beyond 2**53 remain distinct.
    axes = F.array(
        F.struct(
            F.lit("x").alias("axis"),
            F.col(x).alias("x_value"),
            F.lit(None).alias("y_value"),
        ),
        F.struct(
            F.lit("y").alias("axis"),
            F.lit(None).alias("x_value"),
            F.col(y).alias("y_value"),
        ),
    )
    value_counts = (
        df.select(*group_keys, F.inline(axes))
        .groupBy(*group_keys, "axis", "x_value", "y_value")
        .agg(F.count("*").alias("ties"))
        .withColumn(
            "value",
            F.coalesce(
                F.col("x_value").cast("double"), F.col("y_value").cast("double")
            ),
        )
        .filter(not_null("value"))
    )
    positions = with_positions(
        value_counts, "value", [*group_keys, "axis"], then_by=["x_value", "y_value"]
    )
    ranked = df
    for axis, column in (("x", x), ("y", y)):
        ranks = positions.filter(F.col("axis") == axis).select(
            *group_keys,
            F.col(f"{axis}_value").alias(column),
            mean_position().alias(f"{axis}_rank"),
        )
        ranked = lookup_join(
            ranked,
            materialize_unless_small(ranks),
            [*group_keys, column],
            "left",
            keys_from=df,
        )
    return ranked


def _has_variance(column: str) -> Column:
    """Check whether a column's values differ by more than the floating-point error between equal means."""
    min_value = F.min(column).cast("double")
    max_value = F.max(column).cast("double")
    return max_value - min_value > 1e-13 * F.abs(max_value)


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation as an aggregate. It is null for fewer than two rows or a constant column."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_has_variance(x) & _has_variance(y), clip(coefficient, -1.0, 1.0))


def rank_difference_measures() -> list[Column]:
    """Return the aggregates ``n``, ``sum_d_squared`` and ``spearman_corr`` over ``x_rank`` and ``y_rank``.

    The coefficient is ``1 - 6 * sum(d**2) / (n * (n**2 - 1))`` without tie correction. ``n`` counts all rows, while
    the sum skips rows with a null rank. It is computed in doubles, as n**3 overflows 64 bits at two million rows.
    """
    difference = F.col("x_rank") - F.col("y_rank")
    sum_of_squares = F.coalesce(F.sum(difference * difference), F.lit(0.0))
    n = F.count("*").cast("double")
    coefficient = 1 - F.try_divide(6 * sum_of_squares, n * (n * n - 1))
    return [
        F.count("*").alias("n"),
        sum_of_squares.alias("sum_d_squared"),
        coefficient.alias("spearman_corr"),
    ]


def spearman(
    df: DataFrame, x: str, y: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the Spearman coefficient of two columns for each group; see ``rank_difference_measures``."""
    pairs = df.select(*group_keys, F.col(x).alias("x"), F.col(y).alias("y"))
    return (
        with_rank_pair(pairs, "x", "y", group_keys)
        .groupBy(*group_keys)
        .agg(*rank_difference_measures())
    )
