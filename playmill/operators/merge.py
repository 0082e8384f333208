"""Key-based inserts and upserts. Each operation is idempotent, so it can be rerun after an interruption."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.operators import screening
from playmill.operators.screening import LOAD_ID
from playmill.operators.sifting import split_by_bloom_filter
from playmill.operators.sizing import fits_broadcast
from playmill.operators.skew import SALT, HotKeys, lookup_join, task_count_for_keys
from playmill.sources.scratch import materialize, materialize_with_metrics
from playmill.sources.tables import LoadReport, Table


@dataclass(frozen=True)
class MergeReport:
    """Counts of incoming keys that were inserted and that replaced existing rows."""

    inserted: int
    replaced: int


def insert_new_keys(
    table: Table, validated: DataFrame, key: str, *, quarantine_id: str | None = None
) -> LoadReport:
    """Append the rows whose key is not yet in the table, and count the rest as duplicates.

    The key stays unique if it is unique in the table and among the rows to load.
    """
    if table.exists():
        existing_keys = table.read().select(key, F.lit(True).alias("is_known"))
        flagged = lookup_join(validated, existing_keys, key, "left")
        validated = screening.mark_excluded(
            flagged, F.col("is_known"), screening.REPEATED
        ).drop("is_known")
    return table.append(validated, quarantine_id=quarantine_id)


def _semi_join_keys(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Semi-join a narrow DataFrame to ``keys``, keeping task size bounded regardless of the size of either input."""
    if fits_broadcast(keys):
        return lookup_join(df, keys, key, "left_semi")
    num_partitions = task_count_for_keys(df.sparkSession, df.count() + key_count)
    hot_keys = HotKeys(df, [key], num_partitions)
    # Spark co-partitions the rows with the keys, and doesn't coalesce partitions when their count is explicit.
    partitioned_keys = hot_keys.replicate(keys).repartition(
        num_partitions, *hot_keys.join_columns
    )
    return (
        hot_keys.scatter(df)
        .join(partitioned_keys, hot_keys.join_columns, "left_semi")
        .drop(SALT)
    )


def _anti_join_keys(
    df: DataFrame, keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Anti-join ``df`` to ``keys``, using a Bloom filter to limit the shuffle when the keys can't be broadcast."""
    if fits_broadcast(keys):
        return lookup_join(df, keys, key, "left_anti").select(df.columns)
    unmatched, possible_matches = split_by_bloom_filter(df, keys, key, key_count)
    return unmatched.unionByName(lookup_join(possible_matches, keys, key, "left_anti"))


def upsert(
    table: Table, updates: DataFrame, key: str, load_id_expr: Column
) -> MergeReport:
    """Insert ``updates``, replacing all existing rows with the same key. Incoming keys must be unique and non-null.

    ``load_id_expr`` assigns each row to a load partition. The table's key column is scanned to find the partitions
    that hold old versions. Only those and the partitions of the incoming rows are rewritten, except that the first
    merge after a ``replace`` assigns every row to a partition.
    """
    table.finish_pending()
    load_ids = F.collect_set(LOAD_ID)
    updates, metrics = materialize_with_metrics(
        updates.withColumn(LOAD_ID, load_id_expr), keys=F.count("*"), loads=load_ids
    )
    existing = table.read_filed()
    matched_keys = materialize(
        _semi_join_keys(
            existing.select(key, LOAD_ID), updates.select(key), key, metrics["keys"]
        ).distinct()
    )
    replaced_count, matched_load_ids = matched_keys.agg(
        F.count_distinct(key), load_ids
    ).first()
    if affected_load_ids := {*matched_load_ids, *metrics["loads"]}:
        affected_rows = (
            existing
            if table.has_unfiled_rows()
            else table.read_filed(affected_load_ids)
        )
        # Few incoming keys already exist. Joining full rows against only those avoids a shuffle in most merges.
        unchanged_rows = _anti_join_keys(
            affected_rows, matched_keys.select(key), key, replaced_count
        )
        table.rewrite_loads(
            unchanged_rows.withColumn(
                LOAD_ID, F.coalesce(LOAD_ID, load_id_expr)
            ).unionByName(updates),
            affected_load_ids,
        )
    return MergeReport(
        inserted=metrics["keys"] - replaced_count, replaced=replaced_count
    )
