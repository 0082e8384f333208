"""Streams that incrementally update the marts and weekly metrics, at a cost roughly proportional to batch size.

Each mart stream maintains per-game totals and per-group sums. A batch looks up the totals and groups of its games
and applies the deltas to the sums. Whenever the batch count reaches a power of two, the sums are fully recomputed
from all totals and the catalog, so rounding errors don't accumulate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmill.functions.temporal import week_start
from playmill.plans import mart_sums
from playmill.plans.mart_sums import (
    SUMS,
    TOTALS,
    AdditiveMart,
    add_up,
    game_totals,
    compute_sum_deltas,
    initial_sums,
)
from playmill.plans.per_game import exclude_add_ons
from playmill.schemas import MART
from playmill.sources.warehouse import Warehouse
from playmill.streaming.runner import start
from playmill.streaming.runs import SortedRuns, with_key_ranges, write_sorted

WEEKLY_REVIEWS = "weekly_game_reviews"


def _totals_store(warehouse: Warehouse, name: str) -> SortedRuns:
    return SortedRuns(warehouse, name, "app_id", partial(add_up, columns=TOTALS))


def _start_mart(
    warehouse: Warehouse, mart: AdditiveMart, reviews: DataFrame, every: str | None
) -> StreamingQuery:
    totals_store = _totals_store(warehouse, mart.name)
    read_parquet = warehouse.spark.read.parquet
    catalog_path = f"{totals_store.folder}/catalog"

    def get_sums_path(batch_id: int) -> str:
        # Alternate between two directories so that a retried batch can still read the previous batch's sums.
        return f"{totals_store.folder}/sums-{batch_id % 2}"

    def recompute_sums(batch_totals: DataFrame, batch_id: int) -> DataFrame:
        totals_store.add(batch_totals, batch_id)
        write_sorted(mart.weights, "app_id", catalog_path)
        weights = read_parquet(catalog_path)
        all_totals = totals_store.before(batch_id + 1).withColumn("sign", F.lit(1))
        return initial_sums(weights).unionByName(
            compute_sum_deltas(weights, all_totals)
        )

    def increment_sums(batch_totals: DataFrame, batch_id: int) -> DataFrame:
        batch_totals, key_filter = with_key_ranges(batch_totals, "app_id")
        totals_store.add(batch_totals, batch_id)
        previous = add_up(
            totals_store.before(batch_id)
            .filter(key_filter)
            .join(batch_totals, "app_id", "left_semi"),
            TOTALS,
        )
        current = add_up(previous.unionByName(batch_totals), TOTALS)
        signed_totals = previous.withColumn("sign", F.lit(-1)).unionByName(
            current.withColumn("sign", F.lit(1))
        )
        return read_parquet(get_sums_path(batch_id - 1)).unionByName(
            compute_sum_deltas(
                read_parquet(catalog_path).filter(key_filter), signed_totals
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_sums = increment_sums if batch_id & (batch_id + 1) else recompute_sums
        add_up(
            update_sums(game_totals(batch_df, mart.hours), batch_id), SUMS
        ).write.mode("overwrite").parquet(get_sums_path(batch_id))
        warehouse.table(MART, mart.name).replace(
            mart.present(read_parquet(get_sums_path(batch_id)))
        )

    return start(warehouse, mart.name, reviews, write_batch, every=every)


def start_hours_mart(
    warehouse: Warehouse,
    games: DataFrame,
    reviews: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the hours mart after each batch of reviews. Add-ons are excluded from the static ``games`` table."""
    return _start_mart(
        warehouse, mart_sums.hours_mart(exclude_add_ons(games)), reviews, every
    )


def start_price_mart(
    warehouse: Warehouse,
    games: DataFrame,
    reviews: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the price mart after each batch of reviews. Add-ons are excluded from the static ``games`` table."""
    return _start_mart(
        warehouse, mart_sums.price_mart(exclude_add_ons(games)), reviews, every
    )


def start_tags_mart(
    warehouse: Warehouse,
    metadata: DataFrame,
    reviews: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the tags mart after each batch of reviews, using the static tag lists in ``metadata``."""
    return _start_mart(warehouse, mart_sums.tags_mart(metadata), reviews, every)


def weekly_reviews(warehouse: Warehouse) -> DataFrame:
    """Return the current review metrics, one row per game and week."""
    weekly_totals = _totals_store(warehouse, WEEKLY_REVIEWS).read()
    return weekly_totals.withColumn(
        "avg_hours", F.try_divide("hours_sum", "hours_count")
    ).drop("hours_sum", "hours_count")


def start_weekly_reviews(
    warehouse: Warehouse, reviews: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly review counts and playtime per game. Late-arriving reviews update their event-time week."""
    totals_store = _totals_store(warehouse, WEEKLY_REVIEWS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_store.add(game_totals(batch_df, F.col("hours"), "week_start"), batch_id)

    reviews_with_week = reviews.withColumn("week_start", week_start("date")).dropna(
        subset="week_start"
    )
    return start(warehouse, WEEKLY_REVIEWS, reviews_with_week, write_batch, every=every)
