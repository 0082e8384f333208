"""Streaming state in sorted Parquet runs, at a cost roughly proportional to batch size (Bentley and Saxe, 1980).

After ``n`` batches there is one run per set bit of ``n``. The ``n``-th batch is compacted with the runs below the
lowest set bit of ``n``, so each row is rewritten O(log n) times. A batch never overwrites a run that was still
live after the previous batch, so it is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.errors import MissingTableError
from playmill.schemas import STATE
from playmill.sources import files
from playmill.sources.scratch import materialize_with_metrics
from playmill.sources.warehouse import Warehouse

# Parquet skips pages of a sorted file that can't match a filter, so a single-key lookup reads about this many rows.
PAGE_ROWS = 1000

# Approximate limit on the number of key ranges per batch. The narrowest range width within the limit is used.
_MAX_RANGES = 200
_WIDTH_BITS = range(0, 64, 8)
_APPROX_COUNT_ERROR = 0.2


def _any_of(conditions: Sequence[str]) -> str:
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_any_of(conditions[:middle])} OR {_any_of(conditions[middle:])})"


def with_key_ranges(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the materialized DataFrame and a Parquet pushdown predicate covering all its non-null integer keys.

    If the keys are dense and leave almost no empty ranges between their minimum and maximum, the predicate uses
    just those bounds. Otherwise a second scan collects the individual ranges.
    """
    block_counts = {
        f"of_{bits}": F.approx_count_distinct(
            F.shiftright(key, bits), _APPROX_COUNT_ERROR
        )
        for bits in _WIDTH_BITS
    }
    df, metrics = materialize_with_metrics(
        df, keys=F.count(key), lowest=F.min(key), highest=F.max(key), **block_counts
    )
    if not metrics["keys"]:
        return df, F.lit(False)
    bits = next(
        (bits for bits in _WIDTH_BITS if metrics[f"of_{bits}"] <= _MAX_RANGES),
        _WIDTH_BITS[-1],
    )
    min_key = metrics["lowest"]
    max_key = metrics["highest"]
    is_dense = max_key - min_key < metrics["keys"] * PAGE_ROWS
    has_few_gaps = (max_key >> bits) - (min_key >> bits) + 1 <= metrics[
        f"of_{bits}"
    ] * (1 + 2 * _APPROX_COUNT_ERROR)
    if is_dense and has_few_gaps:
        return df, F.col(key).between(min_key, max_key)
    range_starts = [
        block << bits
        for block in df.agg(F.collect_set(F.shiftright(key, bits))).first()[0]
    ]
    return df, F.expr(
        _any_of(
            [
                f"{key} >= {start}L AND {key} <= {start + (1 << bits) - 1}L"
                for start in range_starts
            ]
        )
    )


def write_sorted(df: DataFrame, key: str, path: str) -> None:
    """Overwrite a state directory with rows sorted by ``key`` for efficient lookups."""
    partitioned_df = df.repartitionByRange(
        key, F.hash(*(name for name, dtype in df.dtypes if dtype != "double"))
    )
    writer = partitioned_df.sortWithinPartitions(key).write.option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )
    writer.mode("overwrite").parquet(path)


class SortedRuns:
    """A streaming state store sorted by an integer ``key``. ``combine`` merges rows from different batches."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = warehouse.spark
        self._key = key
        self._combine = combine
        self.folder = f"{warehouse.root}/{STATE}/{name}"

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch whose rows are already combined. Batch IDs start at 0."""
        level = ((batch_id + 1) & ~batch_id).bit_length() - 1
        merged_df = (
            self._combine(batch_df.unionByName(self._runs(range(level))))
            if level
            else batch_df
        )
        write_sorted(merged_df, self._key, f"{self.folder}/run-{level}")
        files.write_text(self._spark, f"{self.folder}/batches", str(batch_id + 1))

    def before(self, batch_id: int) -> DataFrame:
        """Read the runs of all batches before ``batch_id`` without combining them. Requires ``batch_id >= 1``."""
        return self._runs(
            [level for level in range(batch_id.bit_length()) if batch_id >> level & 1]
        )

    def exists(self) -> bool:
        """Return whether any batch has been added."""
        return files.exists(self._spark, f"{self.folder}/batches")

    def read(self) -> DataFrame:
        """Read and combine the rows of all batches."""
        if not self.exists():
            raise MissingTableError(f"No stream has written to {self.folder}")
        return self._combine(
            self.before(int(files.read_text(self._spark, f"{self.folder}/batches")))
        )

    def _runs(self, levels: Sequence[int]) -> DataFrame:
        return self._spark.read.parquet(
            *(f"{self.folder}/run-{level}" for level in levels)
        )
