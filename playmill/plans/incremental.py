"""Incremental, idempotent loads of deliveries into the staging tables.

Staging is the single source of truth: rebuilds, reports and later merges all see the changes applied here.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.temporal import month_start
from playmill.operators.conversion import convert_leniently
from playmill.operators.dedupe import first_by_key, last_by_key
from playmill.operators.merge import MergeReport, insert_new_keys, upsert
from playmill.operators.screening import LOAD_ID
from playmill.operators.sifting import split_by_bloom_filter
from playmill.operators.skew import count_keys, lookup_join
from playmill.plans.marts import HOURS_MART, HOURS_TOTALS, hours_mart
from playmill.plans.refresh import rebuild, require_staging
from playmill.plans.staging import (
    deduplicate_tag_lists,
    screen_games,
    validate_reviews,
    screen_users,
)
from playmill.schemas import MART, STAGING, STATE
from playmill.session import run_concurrently
from playmill.sources import files
from playmill.sources.csv_files import LATIN_1
from playmill.sources.delivery import read_delivery
from playmill.sources.scratch import materialize, materialize_with_metrics
from playmill.sources.tables import LoadReport, Table
from playmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of hash buckets for game and user ids. Each bucket is stored as one load.
_ID_BUCKETS = 8


def add_tag_lists(
    warehouse: Warehouse, lines: DataFrame, *, delivery_id: str | None = None
) -> LoadReport:
    """Insert the first tag list of each game not yet in staging, leaving existing rows unchanged.

    With a ``delivery_id``, rejected lines are quarantined only once even if the delivery is replayed.
    """
    metadata = warehouse.table(STAGING, "metadata")
    return insert_new_keys(
        metadata, deduplicate_tag_lists(lines), "app_id", quarantine_id=delivery_id
    )


def _ingest_delivery(
    warehouse: Warehouse, name: str, validated: DataFrame, delivery_id: str
) -> DataFrame:
    deliveries = warehouse.table(STAGING, f"{name}_deliveries")
    deliveries.append(validated, load_id=delivery_id)
    return deliveries.read_load(delivery_id)


def ingest_reviews(
    warehouse: Warehouse,
    records: DataFrame,
    delivery_id: str,
    date_format: str | None = None,
) -> DataFrame:
    """Cast raw review records, quarantine invalid ones and return the valid ones with their ``position``."""
    return _ingest_delivery(
        warehouse,
        "review",
        validate_reviews(records, "position", date_format=date_format),
        delivery_id,
    )


def review_store(warehouse: Warehouse) -> Table:
    """Return the staging reviews table, which merges partition into one load per month."""
    return warehouse.table(STAGING, "recommendations")


def _month_load_id() -> Column:
    return F.concat(
        F.lit("month-"),
        F.coalesce(
            F.replace(month_start("date").cast("string"), F.lit("+")), F.lit("none")
        ),
    )


def create_review_store(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Load typed reviews into staging, partitioned by month. Assumes no reviews are staged yet."""
    review_store(warehouse).add_to_loads(reviews.withColumn(LOAD_ID, _month_load_id()))


def _get_latest_records(delivery: DataFrame, key: str) -> DataFrame:
    """Return the last record per key. Most keys are unique, and for those records only the key is shuffled."""
    duplicate_keys = (
        count_keys(delivery.select(key), delivery.count())
        .filter(F.col("count") > 1)
        .select(key)
    )
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, keys=F.count("*")
    )
    unique_records, possible_duplicates = split_by_bloom_filter(
        delivery, duplicate_keys, key, metrics["keys"]
    )
    return unique_records.drop("position").unionByName(
        last_by_key(possible_duplicates, key, "position")
    )


def _merge(
    table: Table, delivery: DataFrame, key: str, load_id_expr: Column
) -> MergeReport:
    table.finish_pending()
    latest = _get_latest_records(delivery.dropna(subset=key), key)
    target = table.read()
    # The target's column types may differ if it was loaded in strict mode, cleaned or had its schema inferred.
    latest = (
        latest
        if latest.dtypes == target.dtypes
        else convert_leniently(latest, target.schema)
    )
    report = upsert(table, latest, key, load_id_expr)
    logger.info(
        "Merged %s: %d inserted, %d replaced",
        table.name,
        report.inserted,
        report.replaced,
    )
    return report


def merge_reviews(warehouse: Warehouse, delivery: DataFrame) -> MergeReport:
    """Upsert the last delivered record per ``review_id``, replacing all staged rows with that id."""
    return _merge(review_store(warehouse), delivery, "review_id", _month_load_id())


def append_unseen_reviews(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Append the first record of each new ``review_id`` to its monthly load and return the inserted rows."""
    table = review_store(warehouse)
    table.finish_pending()
    deduped = materialize(first_by_key(delivery, "review_id", "position"))
    # Semi-join the stored ids to the delivered ids first to avoid shuffling the whole table for a small delivery.
    existing_ids = lookup_join(
        table.read().select("review_id"),
        deduped.select("review_id"),
        "review_id",
        "left_semi",
    )
    new_reviews = materialize(
        deduped.join(existing_ids.distinct(), "review_id", "left_anti").select(
            deduped.columns
        )
    )
    table.add_to_loads(new_reviews.withColumn(LOAD_ID, _month_load_id()))
    return new_reviews


def monthly_counts(warehouse: Warehouse, added: DataFrame) -> DataFrame:
    """Count staged reviews (``review_count``) and newly added reviews (``added_count``) per month."""
    dates = (
        review_store(warehouse).read().select("date", F.lit(False).alias("is_added"))
    )
    months = dates.union(added.select("date", F.lit(True))).groupBy(
        month_start("date").alias("review_month")
    )
    return months.agg(
        F.count_if(~F.col("is_added")).alias("review_count"),
        F.count_if("is_added").alias("added_count"),
    )


def merge_delivery(
    warehouse: Warehouse,
    folder: str,
    delivery_id: str,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
) -> dict[str, MergeReport]:
    """Merge the four files in a folder into staging, then rebuild core, the marts and the correlation table.

    The last record of each game, user and review replaces all stored rows with its id. Records with a null id
    are ignored, add-ons are excluded, and existing tag lists are unchanged. Rejected records are quarantined under
    the ``*_deliveries`` and metadata tables. Nothing is written if a file is missing or empty. To recover from an
    interrupted run, call again with the same ``delivery_id``.
    """
    delivery = read_delivery(warehouse.spark, folder, encoding=encoding)
    require_staging(warehouse)

    def merge_dim(name: str, key: str, validated: DataFrame) -> MergeReport:
        bucket = F.concat(
            F.lit("ids-"), F.pmod(F.hash(key), F.lit(_ID_BUCKETS)).cast("string")
        )
        return _merge(
            warehouse.table(STAGING, f"{name}s"),
            _ingest_delivery(warehouse, name, validated, delivery_id),
            key,
            bucket,
        )

    def ingest_and_merge_reviews() -> MergeReport:
        return merge_reviews(
            warehouse,
            ingest_reviews(warehouse, delivery.reviews, delivery_id, date_format),
        )

    def merge_tag_lists() -> MergeReport:
        return MergeReport(
            add_tag_lists(
                warehouse, delivery.metadata, delivery_id=delivery_id
            ).rows_loaded,
            0,
        )

    merges = {
        "games": partial(
            merge_dim,
            "game",
            "app_id",
            screen_games(delivery.games, "position", date_format=date_format),
        ),
        "users": partial(
            merge_dim, "user", "user_id", screen_users(delivery.users, "position")
        ),
        "recommendations": ingest_and_merge_reviews,
        "metadata": merge_tag_lists,
    }
    reports = run_concurrently(warehouse.spark, merges)
    rebuild(warehouse)
    return reports


def update_hours_mart(
    warehouse: Warehouse, games: DataFrame, deliveries: Mapping[str, DataFrame]
) -> LoadReport:
    """Update the hours mart from typed reviews keyed by delivery id. Deliveries already applied are not read.

    The state table holds a sum and count of hours per game and delivery. A delivery's totals are written atomically
    under its id, which also marks it as applied, so an interruption cannot leave the two inconsistent.
    """
    totals = warehouse.table(STATE, HOURS_TOTALS)
    agg_exprs = [
        F.sum("hours").alias("hours_sum"),
        F.count("hours").alias("hours_count"),
    ]
    for delivery_id, reviews in deliveries.items():
        if not totals.has_load(delivery_id):
            totals.append(
                reviews.groupBy("app_id").agg(*agg_exprs), load_id=delivery_id
            )
    mean = F.try_divide(F.sum("hours_sum"), F.sum("hours_count"))
    playtime = totals.read().groupBy("app_id").agg(mean.alias("avg_hours"))
    return warehouse.table(MART, HOURS_MART).replace(hours_mart(games, playtime))


def append_to_hours_mart(
    warehouse: Warehouse, reviews: DataFrame, delivery_id: str
) -> LoadReport:
    """Append typed reviews to staging, so that rebuilds include them, and update the hours mart immediately.

    Staged reviews are rescanned only if another writer has changed them since the last call.
    """
    table = review_store(warehouse)
    totals = warehouse.table(STATE, HOURS_TOTALS)
    spark = warehouse.spark
    version_path = f"{totals.folder}/_staged_version"
    load_id = f"delivery-{delivery_id}"
    table.finish_pending()
    if (
        not files.exists(spark, version_path)
        or files.read_text(spark, version_path) != table.version()
    ):
        totals.clear()
    files.write_text(spark, version_path, "")
    staged = table.read()
    new_loads = {} if table.has_load(load_id) else {load_id: reviews}
    report = update_hours_mart(
        warehouse,
        warehouse.table(STAGING, "games").read(),
        {"staged": staged, **new_loads},
    )
    if new_loads:
        table.append(reviews.select(staged.columns), load_id=load_id)
    files.write_text(spark, version_path, table.version())
    return report
