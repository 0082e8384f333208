"""Spark session helpers. Jobs run in any session; their results do not depend on these settings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Lets a load write valid and quarantined rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming and iterative jobs rerun the same plans; the default of 100 entries forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every restarted stream would recompile its plans.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active default_setting contexts, keyed by session ID and setting name.
_default_ref_counts: Counter[tuple[str, str]] = Counter()
_default_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("playmill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for actions run within the context."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def default_setting(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily apply one of ``DEFAULT_SETTINGS``, unless the session already sets it.

    Contexts in different threads may overlap. The setting is unset when the last one exits.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    with _default_lock:
        if (
            uses_default := key in _default_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, DEFAULT_SETTINGS[name])
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, **columns: Sequence[object]
) -> DataFrame:
    """Create a small DataFrame from Python values via Arrow, so reading it starts no Python workers."""
    return spark.createDataFrame(pa.table(columns))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
