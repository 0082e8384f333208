"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmill.errors import MissingSettingError
from playmill.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_releases", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in a single process, i.e. under a ``local[n]`` master."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one uses ``spark.sql.warehouse.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_single_process(spark):
        raise MissingSettingError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


@contextmanager
def scope() -> Iterator[None]:
    """Clean up scratch folders this thread creates in the block, so they don't accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _make_folder(
    spark: SparkSession, purpose: str, scoped: bool
) -> tuple[str, Callable[[], None]]:
    folder = f"{get_scratch_root(spark)}/playmill-{purpose}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, folder)
    if scoped and (stack := _cleanup_stack.get()):
        stack.callback(cleanup)
    return folder, cleanup


def create_scratch_folder(
    spark: SparkSession, purpose: str, *, scoped: bool = True
) -> str:
    """Create an empty scratch folder that is cleaned up on application exit or, if ``scoped``, on scope exit."""
    return _make_folder(spark, purpose, scoped)[0]


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back, optionally in another session.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics
    for choosing between broadcast and shuffle joins. ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    folder, cleanup = _make_folder(spark, "rows", scoped=True)
    rows.write.mode("append").options(**(options or {})).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, spark: SparkSession | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return materialize(observed_df, spark), observation.get


def free(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in materialized_dfs:
        _cleanup_callbacks.pop(df)()
