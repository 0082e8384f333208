"""Join a fact table on one key and group it by another without reshuffling it in between.

The facts are hash-partitioned once by the grouping key into blocks of bounded size. Each lookup row is then
replicated once to every block that needs it, regardless of how many facts it matches there.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.sizing import fits_broadcast, task_count_for_rows
from playmill.session import setting

BLOCK = "fact_block"


class FactBlocks:
    """A fact table, exposed as ``rows``, partitioned by ``partition_keys`` into cached blocks of about ``size`` rows.

    Aggregates, windows and joins whose keys include ``BLOCK`` need no shuffle if they run within the ``with``
    statement. The facts must be cheap to count.
    """

    def __init__(
        self, facts: DataFrame, partition_keys: Sequence[str], key: str, size: int
    ) -> None:
        self._key = key
        self._count = task_count_for_rows(facts, size)
        self._held = ExitStack()
        self.rows = self._deal(
            facts.withColumn(
                BLOCK,
                F.pmod(F.xxhash64(*partition_keys), F.lit(self._count)).cast("int"),
            )
        )

    def __enter__(self) -> Self:
        self._held.enter_context(
            setting(
                self.rows.sparkSession,
                "spark.sql.requireAllClusterKeysForCoPartition",
                "false",
            )
        )
        self._held.callback(self.rows.persist().unpersist)
        self._routes = (
            self.rows.select(BLOCK, self._key)
            .distinct()
            .repartition(self._count, self._key)
        )
        self._held.callback(self._routes.persist().unpersist)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, F.col(BLOCK))

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join the facts to a lookup table with few rows per ``key``, without shuffling the facts."""
        if fits_broadcast(lookup):
            return self.rows.join(F.broadcast(lookup), self._key, how)
        replicated_lookup = self._deal(
            self._routes.join(lookup.hint("shuffle_hash"), self._key)
        )
        return self.rows.join(
            replicated_lookup.hint("shuffle_hash"), [BLOCK, self._key], how
        )
