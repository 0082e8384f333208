"""Row-level validation that tags each input record with an outcome instead of dropping it.

A *validated* DataFrame has a table's columns plus an outcome per row. Writing it to a warehouse table
stores the accepted rows, quarantines the rejected ones and counts all of them in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME = "playmill_outcome"
REASON = "reject_reason"
RECORD = "rejected_record"
# Number of input records a row represents after deduplication; defaults to one if the column is absent.
COPIES = "playmill_copies"
# Whether a lenient load kept the row even though not all of its fields could be mapped to columns.
IS_RAGGED = "playmill_is_ragged"
LOAD_ID = "playmill_load"
RESERVED_COLUMNS = (OUTCOME, REASON, RECORD, COPIES, IS_RAGGED, LOAD_ID)

REJECTION_NOTICE = "Rejected record: "

LOADED = "loaded"
REJECTED = "rejected"
FILTERED = "filtered"
REPEATED = "repeated"


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that a later filter doesn't recompute expensive columns. Rows are unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, but does not push down a filter
    on a generator's output.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the message of the first check whose failure condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(failed, message) for message, failed in checks.items()),
        F.lit(None).cast("string"),
    )


def validate_rows(
    df: DataFrame, columns: Iterable[Column | str], *, reason: Column, record: Column
) -> DataFrame:
    """Select ``columns`` and mark rows with a non-null ``reason`` as rejected, keeping ``record`` as their raw text."""
    is_rejected = F.col(REASON).isNotNull()
    return df.withColumn(REASON, reason).select(
        *columns,
        F.when(is_rejected, REJECTED).otherwise(LOADED).alias(OUTCOME),
        REASON,
        F.when(is_rejected, record).alias(RECORD),
    )


def as_json(record: str) -> Column:
    """Serialize the named struct column to JSON for quarantine, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def get_outcome(df: DataFrame) -> Column:
    """Return the outcome column, defaulting to ``LOADED`` if the DataFrame was never validated."""
    return F.col(OUTCOME) if OUTCOME in df.columns else F.lit(LOADED)


def mark_excluded(
    df: DataFrame, condition: Column, outcome: str = FILTERED
) -> DataFrame:
    """Tag accepted rows that match ``condition`` with ``outcome``, so they are counted but not loaded."""
    current = get_outcome(df)
    return df.withColumn(
        OUTCOME, F.when((current == LOADED) & condition, outcome).otherwise(current)
    )


def raise_on_reject(validated: DataFrame) -> DataFrame:
    """Make the outcome column raise an error with the rejection reason when evaluated for a rejected row."""
    if REASON not in validated.columns:
        return validated
    error_message = F.concat(F.lit(REJECTION_NOTICE), REASON, F.lit(": "), RECORD)
    return validated.withColumn(
        OUTCOME,
        F.when(F.col(OUTCOME) == REJECTED, F.raise_error(error_message)).otherwise(
            F.col(OUTCOME)
        ),
    )


def select_outcomes(
    validated: DataFrame, *columns: Column | str, fail_on_reject: bool = False
) -> DataFrame:
    """Select ``columns`` along with each row's ``outcome`` and rejection ``reason``.

    With ``fail_on_reject``, a rejected row fails the job instead.
    """
    validated = raise_on_reject(validated) if fail_on_reject else validated
    return validated.select(
        *columns, F.col(OUTCOME).alias("outcome"), F.col(REASON).alias("reason")
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that a load would store, without the validation columns."""
    return (
        with_pushdown_barrier(validated)
        .filter(get_outcome(validated) == LOADED)
        .drop(*RESERVED_COLUMNS)
    )
