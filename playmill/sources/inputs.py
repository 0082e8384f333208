"""Validate input files before anything is written, and track the order of their records."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.errors import EmptyInputError
from playmill.session import run_concurrently

# Metadata columns identifying a row's source file and split. Select them in the scan for ``with_position``.
ORIGIN = ("_metadata.file_path", "_metadata.file_block_start")


@dataclass(frozen=True)
class ValidatedInput:
    """Files, folders or glob patterns that are known to contain data.

    ``fingerprint`` changes when a file is added, removed, resized or rewritten.
    """

    paths: tuple[str, ...]
    fingerprint: int

    def __str__(self) -> str:
        return ", ".join(self.paths)


Input = str | ValidatedInput


def _fingerprint() -> Column:
    return F.bit_xor(F.xxhash64("path", "length", "modificationTime"))


def check_input(spark: SparkSession, source: Input) -> ValidatedInput:
    """Validate an input, raising ``FileNotFoundError`` if it is missing or ``EmptyInputError`` if it is empty.

    Only the file listing is read. An already validated input is returned unchanged.
    """
    if isinstance(source, ValidatedInput):
        return source
    try:
        listing_df = spark.read.format("binaryFile").load(source)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input not found: {source}") from None
        raise
    total_bytes, fingerprint = listing_df.agg(F.sum("length"), _fingerprint()).first()
    if not total_bytes:
        raise EmptyInputError(f"Input is empty: {source}")
    return ValidatedInput((source,), fingerprint)


def stream_files(spark: SparkSession, folder: str, **source_options: str) -> DataFrame:
    """Stream the metadata of files arriving in a folder, so each micro-batch can be read like any other input."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .options(**source_options)
        .load(folder)
        .drop("content")
    )


def get_batch_input(batch_df: DataFrame) -> ValidatedInput | None:
    """Return the non-empty files in a ``stream_files`` micro-batch as an input, or ``None`` if there are none."""
    paths, fingerprint = (
        batch_df.filter("length > 0")
        .agg(F.collect_list("path"), _fingerprint())
        .first()
    )
    escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in sorted(paths))
    return ValidatedInput(tuple(escaped_paths), fingerprint) if paths else None


def validate_inputs(
    spark: SparkSession, sources: Mapping[str, Input]
) -> dict[str, ValidatedInput]:
    """Validate named inputs concurrently, so a job can reject a delivery before its first write."""
    return run_concurrently(
        spark,
        {name: partial(check_input, spark, source) for name, source in sources.items()},
    )


def with_position(df: DataFrame) -> DataFrame:
    """Replace the ``ORIGIN`` columns with a ``position`` that sorts by file path, then by order within the file.

    The rows must not have been shuffled. A row ID alone is not enough: it increases within a split, but Spark
    doesn't assign splits in file order.
    """
    position = F.struct(
        "file_path", "file_block_start", F.monotonically_increasing_id().alias("row")
    )
    return df.withColumn("position", position).drop("file_path", "file_block_start")
