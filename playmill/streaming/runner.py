"""Helpers for starting streaming queries that checkpoint to their target warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmill.schemas import REVIEWS
from playmill.sources import scratch
from playmill.sources.warehouse import Warehouse


def stream_reviews(spark: SparkSession, path: str, **source_options: str) -> DataFrame:
    """Read a directory of Parquet files as a stream with the reviews schema."""
    return spark.readStream.schema(REVIEWS).options(**source_options).parquet(path)


def start(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start the named streaming query, or resume it from its checkpoint.

    ``write_batch`` receives each micro-batch and its zero-based ID. An interrupted batch is replayed with the same
    data, so the write must be idempotent. If ``every`` is set, e.g. to ``"5 minutes"``, the query keeps running at
    that trigger interval; otherwise it stops after processing the available files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.queryName(f"{warehouse.name}_{name}")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
