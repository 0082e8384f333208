"""Per-user review sessionization and burst detection.

A session continues while consecutive reviews are at most 24 hours apart. Reviews on the same calendar day
therefore always share a session, so they are pre-aggregated by user and day. This limits each user to one row
per day, regardless of review count. Each batch writes its own sessions. Overlapping or adjacent sessions are
merged when their runs are compacted or read, so sessionizing a batch needs no state lookup.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmill.functions.nulls import not_null
from playmill.functions.temporal import calendar_day
from playmill.operators.sizing import task_count_for_rows
from playmill.sources.scratch import materialize
from playmill.sources.warehouse import Warehouse
from playmill.streaming.runner import start
from playmill.streaming.runs import SortedRuns

REVIEW_SESSIONS = "review_sessions"
SESSION_GAP = timedelta(hours=24)

# Each task sorts and groups its spans in memory, where they occupy many times their shuffle size.
SPANS_PER_TASK = 500_000


def _session_store(warehouse: Warehouse) -> SortedRuns:
    def combine(sessions: DataFrame) -> DataFrame:
        return _merge_sessions(sessions, task_count_for_rows(sessions, SPANS_PER_TASK))

    return SortedRuns(warehouse, REVIEW_SESSIONS, "user_id", combine)


def review_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including short and still-open ones."""
    return _session_store(warehouse).read()


def get_review_bursts(warehouse: Warehouse, min_reviews: int = 3) -> DataFrame:
    """Return the stored sessions with at least ``min_reviews`` reviews."""
    return review_sessions(warehouse).filter(F.col("review_count") >= min_reviews)


def _daily_sessions(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews into one session per user and calendar day."""
    return (
        reviews.filter(not_null("user_id", "date"))
        .groupBy("user_id", calendar_day("date").alias("day"))
        .agg(
            F.min("date").alias("session_start"),
            F.max("date").alias("session_end"),
            F.count("*").alias("review_count"),
            F.count_if(~F.col("is_recommended")).alias("negative_count"),
        )
        .drop("day")
    )


def _merge_sessions(spans: DataFrame, tasks: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition(tasks, "user_id")
        .withColumn(
            "follows_gap",
            F.col("session_start") > max_previous_end + F.lit(SESSION_GAP),
        )
        .withColumn("session", F.count_if("follows_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("review_count").alias("review_count"),
            F.sum("negative_count").alias("negative_count"),
        )
        .drop("session")
    )


def start_sessions(
    warehouse: Warehouse, reviews: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start the sessionization stream. A late-arriving review may extend a past session or merge two sessions."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = _merge_sessions(
            _daily_sessions(batch_df), task_count_for_rows(batch_df, SPANS_PER_TASK)
        )
        _session_store(warehouse).add(materialize(sessions), batch_id)

    return start(warehouse, REVIEW_SESSIONS, reviews, write_batch, every=every)
