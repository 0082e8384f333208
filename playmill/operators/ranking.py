"""Exact ranks, percentiles and top-k lists that never sort a whole table or a huge group in one task.

Ranks are computed on a histogram with one row per distinct value, so ties add no cost. If a group's
histogram is still too large for one task, the values are bucketed into range slices that are summed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.session import shuffle_partitions
from playmill.sources.scratch import materialize_with_metrics

# Maximum number of histogram rows per group that a single task sorts without slicing.
SLICE_ROWS = 100_000


def histogram(rows: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows per group and distinct non-null value, returning the count as ``ties``."""
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.count("*").alias("ties"))
    )


def _with_cumulative_counts(
    counts: DataFrame, order: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    running_total = F.sum("ties").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("ties").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns({"below": running_total - F.col("ties"), "total": total})


def _with_sliced_cumulative_counts(
    counts: DataFrame, order: Sequence[str], group_cols: Sequence[str], num_slices: int
) -> DataFrame:
    value = order[0]
    boundaries = counts.approxQuantile(
        value, [step / num_slices for step in range(1, num_slices)], 0.1 / num_slices
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *boundaries, math.inf}),
        inputCol=value,
        outputCol="slice",
        handleInvalid="keep",
    )
    sliced = bucketizer.transform(counts).withColumn(
        "part", F.struct(*group_cols, F.col("slice").cast("int").alias("slice"))
    )
    slice_sizes = (
        sliced.groupBy("part")
        .agg(F.sum("ties").alias("ties"))
        .select("part", "part.*", "ties")
    )
    offsets = _with_cumulative_counts(slice_sizes, ["slice"], group_cols).select(
        "part", F.col("below").alias("offset"), "total"
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    below = F.col("offset") + F.sum("ties").over(window) - F.col("ties")
    return sliced.join(offsets, "part").select(
        *counts.columns, below.alias("below"), "total"
    )


def with_positions(
    counts: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    *,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group row counts to a numeric histogram: ``below`` (rows with a smaller value) and ``total`` (all rows).

    ``then_by`` breaks ties between the few histogram rows that may share a value.
    """
    order = [value, *then_by]
    counts, metrics = materialize_with_metrics(counts, length=F.count("*"))
    max_group_size = metrics["length"]
    if group_cols and max_group_size > SLICE_ROWS:
        max_group_size = (
            counts.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        )
    if max_group_size <= SLICE_ROWS:
        return _with_cumulative_counts(counts, order, group_cols)
    num_slices = (
        min(
            math.ceil(metrics["length"] / SLICE_ROWS),
            shuffle_partitions(counts.sparkSession),
        )
        * 4
    )
    return _with_sliced_cumulative_counts(counts, order, group_cols, num_slices)


def mean_position() -> Column:
    """Return the 1-based average rank of tied rows, for use on the result of ``with_positions``."""
    return F.col("below") + (F.col("ties") + 1) / 2


def with_average_rank(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add the ascending rank of ``value`` over all rows. Ties get their average rank; nulls get a null rank."""
    ranks = with_positions(histogram(rows, value), value).select(
        value, mean_position().alias(name)
    )
    return lookup_join(rows, materialize_unless_small(ranks), value, "left").select(
        *rows.columns, name
    )


def exact_percentiles(
    rows: DataFrame,
    value: str,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute each group's non-null count (``total``) and one linearly interpolated percentile per named fraction."""

    def value_at(position: Column) -> Column:
        contains_position = (F.col("below") <= position) & (
            position < F.col("below") + F.col("ties")
        )
        return F.max(F.when(contains_position, F.col(value)))

    def interpolate_percentile(fraction: float) -> Column:
        position = fraction * (F.col("total") - 1)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.least(low + (position - F.floor(position)) * (high - low), high)

    positions = with_positions(histogram(rows, value, group_cols), value, group_cols)
    percentiles = [
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return positions.groupBy(*group_cols, "total").agg(*percentiles)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so even a huge group shuffles at most
    ``limit`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
