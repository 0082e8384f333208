"""Helpers for running vectorized Python in Spark tasks and materializing large intermediate results of corpus jobs."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.operators.sizing import task_count
from playmill.session import setting
from playmill.sources import files, scratch

Batches = Iterable[pa.RecordBatch]

# Process text in chunks of this size to keep per-byte arrays small.
CHUNK_BYTES = 256 * 1024

# A single row can be several megabytes. By default, Parquet checks sizes only every 100 rows, and Spark reads
# thousands of rows from a row group at once.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# Values for the mallopt(3) parameters M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_MALLOC_OPTIONS = {-1: 192 * 1024 * 1024, -3: 32 * 1024 * 1024}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers, regardless of where the driver imported it from."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("playmill"), "playmill"
        ):
            archive.writestr(name, source)
    path = f"{scratch.create_scratch_folder(spark, 'code', scoped=False)}/playmill_for_tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


@cache
def _reuse_freed_memory() -> None:
    """Configure this worker's allocator to retain freed memory (glibc only).

    Otherwise, every multi-megabyte array is returned to the OS when freed, causing page faults on the next allocation.
    """
    if platform.libc_ver()[0] == "glibc":
        for option, size in _MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, size)
        pa.set_memory_pool(pa.system_memory_pool())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the workers and apply ``func`` with ``mapInArrow``."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        _reuse_freed_memory()
        return iter(func(batches))

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices containing about ``size`` bytes of text each. Individual texts are never split."""
    byte_offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])[
        :-1
    ]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null ``text`` and ``extra_columns``, one chunk at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in chunk_slices(columns[0], size)
            ]
        )

    ship_library(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text, *extra_columns
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer input files than cores, so that all cores are used."""
    cores = min(df.sparkSession.sparkContext.defaultParallelism, task_count(df))
    return df.repartition(task_count(df)) if 0 < len(df.inputFiles()) < cores else df


@contextmanager
def bulky_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files as soon as each action finishes."""
    with (
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet, with settings tuned for large rows."""
    with bulky_rows(df.sparkSession):
        return scratch.materialize(df, options=PARQUET_OPTIONS)


def unnest_with_results(df: DataFrame, **results: Column) -> DataFrame:
    """Unnest the input columns from the ``row`` struct and append ``results``, replacing columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    input_columns = [F.col("row").getField(name).alias(name) for name in names]
    return df.select(
        "row", *(result.alias(name) for name, result in results.items())
    ).select(*input_columns, *results)
