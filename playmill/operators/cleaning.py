"""Clean text records: drop incomplete records, deduplicate, cast types and drop records that fail to cast.

Deduplication compares the raw text, so ``7`` and ``007`` are different records. It uses a partial aggregation,
so any number of copies of one record costs a single shuffled row per input partition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.functions.assignment import is_missing_value
from playmill.operators import screening
from playmill.operators.conversion import malformed_text, cast_columns

INCOMPLETE = "incomplete"
DUPLICATE = "duplicate"
UNCONVERTIBLE = "unconvertible"
KEPT = "kept"


def _classify_records(
    records: DataFrame, schema: StructType, date_format: str | None
) -> DataFrame:
    """Return each distinct record's typed columns, raw ``texts``, copy count and first copy's status (``fate``)."""
    grouped = records.groupBy(*schema.names, malformed_text(records).alias("malformed"))
    typed = grouped.agg(F.count("*").alias(screening.COPIES)).select(
        *cast_columns(records, schema, date_format=date_format),
        F.struct(*schema.names).alias("texts"),
        screening.COPIES,
        "malformed",
    )
    missing_checks = (
        is_missing_value(
            f"texts.{field.name}", records.schema[field.name].dataType, field.dataType
        )
        for field in schema
    )
    status = (
        F.when(F.isnotnull("malformed"), UNCONVERTIBLE)
        .when(~reduce(or_, map(F.isnull, schema.names)), KEPT)
        .when(reduce(or_, missing_checks), INCOMPLETE)
        .otherwise(UNCONVERTIBLE)
    )
    return typed.withColumn("fate", status).drop("malformed")


def screen_by_cleaning(
    records: DataFrame, schema: StructType, date_format: str | None = None
) -> DataFrame:
    """Mark records so that a load writes the clean ones and counts the rest as filtered or duplicate."""
    return screening.mark_excluded(
        _classify_records(records, schema, date_format), F.col("fate") != KEPT
    ).drop("texts", "fate")


def clean_records(
    records: DataFrame, schema: StructType, date_format: str | None = None
) -> DataFrame:
    """Return the typed rows that pass cleaning. They contain no nulls. Dates are ISO unless a format is given."""
    return screening.get_accepted_rows(screen_by_cleaning(records, schema, date_format))


def trace_cleaning(
    records: DataFrame, schema: StructType, date_format: str | None = None
) -> DataFrame:
    """Return each record's cleaning outcome as ``step``, ``record`` (JSON text, null if kept) and ``record_count``.

    Identical records share one row per step. All copies of an incomplete record count as incomplete. For a
    complete record, all but one count as duplicates.
    """
    status = F.col("fate")
    copy_count = F.col(screening.COPIES)
    duplicate_count = F.when(status == INCOMPLETE, 0).otherwise(copy_count - 1)
    step_counts = F.array(
        F.struct(
            status.alias("step"), (copy_count - duplicate_count).alias("record_count")
        ),
        F.struct(F.lit(DUPLICATE).alias("step"), duplicate_count.alias("record_count")),
    )
    record = F.when(F.col("step") != KEPT, screening.as_json("texts"))
    return (
        _classify_records(records, schema, date_format)
        .select("texts", F.inline(step_counts))
        .filter(F.col("record_count") > 0)
        .select("step", record.alias("record"), "record_count")
    )
