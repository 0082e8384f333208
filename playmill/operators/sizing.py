"""Broadcast, materialization and parallelism decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from playmill.session import shuffle_partitions
from playmill.sources.scratch import materialize

# Deliberately small, because the input is compressed on disk and about to be exploded or iterated over.
_BYTES_PER_TASK = 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def materialize_unless_small(lookup: DataFrame) -> DataFrame:
    """Materialize a derived lookup table unless its estimated size is already within the broadcast threshold.

    Spark greatly overestimates aggregates and joins, and would shuffle the fact table before learning the actual size.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def task_count(df: DataFrame) -> int:
    """Return the task count for compute-heavy work: at least one per core, capped at the shuffle partition count.

    By default, Spark coalesces shuffle partitions by size in bytes, regardless of the downstream processing cost.
    """
    spark = df.sparkSession
    target_tasks = max(
        _estimated_bytes(df) // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return min(target_tasks, shuffle_partitions(spark))


def task_count_for_rows(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return the task count for about ``rows_per_task`` rows each, with at least one task per core.

    The result is not capped at the session's shuffle partition count, so task memory doesn't grow with the input.
    """
    return max(
        math.ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
