"""Skew-resistant joins and row expansion for data in which one key accounts for a large share of the rows.

Spark's adaptive skew join doesn't apply when one side is an aggregate on the join key, as is the case for nearly
every lookup in this library. Hot keys are therefore salted explicitly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmill.operators.sizing import fits_broadcast, task_count
from playmill.session import shuffle_partitions

SALT = "join_salt"

# Spark sizes tasks by shuffle bytes, but key-only rows take ten to twenty times more space in a sort or hash table
# than in the shuffle. This many keys need tens of megabytes.
KEYS_PER_TASK = 500_000

_SAMPLE_FRACTION = 0.02
_RANGE_CHUNK = 10_000

# Salts are hashed to partitions, so with only one salt per partition about a third of them would get none.
_SALTS_PER_PARTITION = 4

# Lower bound on sampled rows per partition. A key sampled only a few times is too small to cause skew.
_MIN_FAIR_SHARE = 4


def _deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are safe to partition by. Float sums and collected lists may change when recomputed."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type not in ("double", "float") and "<" not in data_type
    ]


class HotKeys:
    """Detects and salts fact table keys that would each fill half a shuffle partition or more.

    Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
    There are at most two hot keys per partition. Each gets salts in proportion to its share of the
    rows, for a total of at most eight salts per partition. ``partitions`` defaults to the session's setting.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> None:
        partitions = partitions or shuffle_partitions(facts.sparkSession)
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
        )
        sample = facts.select(key_hash.alias("key_hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = dict(
            sample.rollup("key_hash")
            .count()
            .orderBy(F.desc("count"))
            .take(2 * partitions + 1)
        )
        rows_per_partition = max(counts.pop(None, 0) / partitions, _MIN_FAIR_SHARE)
        # Rounding up to powers of two keeps the expression to a few set lookups, however many keys are hot.
        hashes_by_salt_count = defaultdict(list)
        for hot_hash, count in counts.items():
            if count > rows_per_partition / 2:
                hashes_by_salt_count[
                    2
                    ** math.ceil(
                        math.log2(_SALTS_PER_PARTITION * count / rows_per_partition)
                    )
                ].append(hot_hash)
        salt_cases = [
            F.when(key_hash.isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        ]
        self._salts = F.coalesce(*salt_cases, F.lit(1)) if salt_cases else None
        self.is_hot = self._salts > 1 if salt_cases else None
        self.join_columns = [*keys, SALT] if salt_cases else list(keys)

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign a salt value to each row of a hot key.

        The salt is a deterministic hash of the row and its input partition, independent of row order. Identical rows
        from different partitions are still spread out, and a retried task sends every row to the same partition.
        """
        if self._salts is None:
            return facts
        return facts.withColumn(
            SALT,
            F.pmod(
                F.hash(*_deterministic_columns(facts), F.spark_partition_id()),
                self._salts,
            ),
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row of a hot key once per salt value of that key."""
        if self._salts is None:
            return lookup
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._salts - 1)))

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join, spreading each hot key across shuffle partitions in proportion to its row count."""
        return (
            self.scatter(facts)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop(SALT)
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table whose keys may be skewed to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Otherwise both sides are
    shuffled and the hot keys, including null, are salted. If ``facts`` is expensive to compute, pass a
    cheaper table with the same key distribution as ``keys_from`` to sample for hot keys instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps no unmatched lookup rows, so it can't be a {how} join"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(lookup, keys, how)
    return HotKeys(facts if keys_from is None else keys_from, keys).join(
        facts, lookup, how
    )


def task_count_for_keys(spark: SparkSession, key_count: int) -> int:
    """Return the task count for about ``KEYS_PER_TASK`` keys each, with at least one task per core."""
    return max(
        math.ceil(key_count / KEYS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def count_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Return each distinct key with its ``count``, using the approximate ``row_count`` to keep task size bounded.

    Map-side aggregation would make a task hold every key of its input split, so it is used only for hot keys.
    """
    num_tasks = task_count_for_keys(keys.sparkSession, row_count)
    is_hot = HotKeys(keys, keys.columns, num_tasks).is_hot
    is_hot = F.lit(False) if is_hot is None else is_hot
    hot_keys = keys.filter(is_hot)
    other_keys = keys.filter(~is_hot).repartition(num_tasks, *keys.columns)
    # A window needs one sort, whereas groupBy would build two hash tables (partial and final) in the same task.
    window = Window.partitionBy(keys.columns).orderBy(keys.columns)
    numbered = other_keys.withColumns(
        {"count": F.count("*").over(window), "copy_number": F.row_number().over(window)}
    )
    return (
        numbered.filter("copy_number = 1")
        .drop("copy_number")
        .union(hot_keys.groupBy(keys.columns).count())
    )


def explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` = 1 to ``count``, splitting very long ranges across tasks."""
    ranges = df.withColumn("range_end", count.cast("bigint")).filter(
        F.col("range_end") > 0
    )
    chunks = ranges.withColumn(
        "range_start", F.explode(F.sequence(F.lit(1), "range_end", F.lit(_RANGE_CHUNK)))
    )
    chunk_values = F.sequence(
        "range_start", F.least(F.col("range_start") + (_RANGE_CHUNK - 1), "range_end")
    )
    repartitioned = chunks.repartition(task_count(df), *_deterministic_columns(chunks))
    return repartitioned.select(*df.columns, F.explode(chunk_values).alias(output_col))
