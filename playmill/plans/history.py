"""Month-end snapshots of the marts, used to check whether their results are stable as reviews accumulate.

Each month produces deltas only for the games reviewed in that month. The deltas are aggregated by group and then
summed cumulatively, so the cost doesn't grow with the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.temporal import month_start
from playmill.plans import mart_sums, marts
from playmill.plans.mart_sums import (
    SUMS,
    TOTALS,
    AdditiveMart,
    add_up,
    game_totals,
    compute_sum_deltas,
    initial_sums,
)
from playmill.sources.scratch import materialize

MART_HISTORY = "mart_history"
MONTH = "snapshot_month"


def _build_snapshots(
    mart: AdditiveMart, reviews: DataFrame, months: Sequence[date]
) -> DataFrame:
    game_window = Window.partitionBy("app_id").orderBy(MONTH)
    running_totals = F.struct(
        *(F.sum(name).over(game_window).alias(name) for name in TOTALS)
    )
    monthly_totals = game_totals(reviews, mart.hours, MONTH)
    states = monthly_totals.withColumn("new", running_totals).withColumn(
        "old", F.lag("new").over(game_window)
    )
    signed = F.array(
        F.col("new").withField("sign", F.lit(1)),
        F.col("old").withField("sign", F.lit(-1)),
    )
    deltas = compute_sum_deltas(
        mart.weights,
        states.select("app_id", MONTH, F.inline(F.array_compact(signed))),
        MONTH,
    )

    date_spine = initial_sums(mart.weights).withColumn(
        MONTH, F.explode(F.lit(list(months)).cast("array<date>"))
    )
    group_window = Window.partitionBy("group").orderBy(MONTH)
    running_sums = {
        name: F.sum(name).over(group_window) for name in SUMS if name != "weight"
    }
    return mart.present(
        add_up(date_spine.unionByName(deltas), SUMS).withColumns(running_sums), MONTH
    )


def build_mart_history(
    games: DataFrame, reviews: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Build a cumulative overview of all marts for each ``snapshot_month`` that has reviews.

    Reviews with a null date are excluded. Every snapshot uses the full set of games and tag lists.
    """
    dated_reviews = reviews.withColumn(MONTH, month_start("date")).dropna(subset=MONTH)
    months = dated_reviews.agg(F.collect_set(MONTH)).first()[0]
    hours = materialize(
        _build_snapshots(mart_sums.hours_mart(games), dated_reviews, months)
    )
    price = _build_snapshots(mart_sums.price_mart(games), dated_reviews, months)
    tags = _build_snapshots(mart_sums.tags_mart(metadata), dated_reviews, months)
    return marts.overview(
        hours, price, tags, marts.rating_correlation(hours, MONTH), MONTH
    )
