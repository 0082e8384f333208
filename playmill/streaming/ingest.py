"""Streaming ingestion into staging. Retries are idempotent: a micro-batch overwrites or skips rows it already wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmill.operators.sizing import fits_broadcast
from playmill.plans.incremental import add_tag_lists
from playmill.plans.staging import validate_reviews
from playmill.schemas import REVIEWS, STAGING
from playmill.sources.csv_files import LATIN_1, load_records
from playmill.sources.inputs import get_batch_input, with_position
from playmill.sources.warehouse import Warehouse
from playmill.streaming.runner import start
from playmill.streaming.runs import SortedRuns, with_key_ranges

DISTINCT_REVIEWS = "distinct_reviews"


def start_review_staging(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append CSV files listed by ``stream_files`` to staging, parsed, cast and quarantined as in the batch load."""
    table = warehouse.table(STAGING, "recommendations")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        def append_reviews(raw_df: DataFrame) -> None:
            table.append(
                validate_reviews(raw_df, date_format=date_format),
                load_id=f"review_staging-{batch_id}",
            )

        if source := get_batch_input(files_df):
            load_records(
                warehouse.spark,
                source,
                REVIEWS.names,
                append_reviews,
                encoding=encoding,
            )

    return start(warehouse, "review_staging", arrivals, process_batch, every=every)


def start_tag_list_staging(
    warehouse: Warehouse, lines_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Stage the first tag list per game from a stream of JSON lines. Files within a micro-batch are ordered by name."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_tag_lists(
            warehouse,
            with_position(batch_df),
            delivery_id=f"tag_list_staging-{batch_id}",
        )

    return start(warehouse, "tag_list_staging", lines_df, process_batch, every=every)


def start_review_dedupe(
    warehouse: Warehouse, reviews: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate reviews across all micro-batches, however late duplicates arrive, and append those without nulls.

    The deduplication state is sorted by review ID, so each micro-batch reads only the ID ranges it contains.
    """
    table = warehouse.table(STAGING, DISTINCT_REVIEWS)
    dedupe_state = SortedRuns(
        warehouse, DISTINCT_REVIEWS, "review_id", combine=lambda df: df
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        load_id = f"review_dedupe-{batch_id}"
        if batch_id:
            new_df, key_range_filter = with_key_ranges(new_df, "review_id")
            history_df = dedupe_state.before(batch_id).filter(key_range_filter)
            # Broadcast a small batch to avoid shuffling the history. A large batch would just be shuffled twice.
            if fits_broadcast(new_df):
                history_df = history_df.join(new_df, batch_df.columns, "left_semi")
            new_df = new_df.join(history_df, batch_df.columns, "left_anti")
        table.append(new_df, load_id=load_id)
        dedupe_state.add(table.read_load(load_id), batch_id)

    return start(
        warehouse, "review_dedupe", reviews.dropna(), process_batch, every=every
    )
