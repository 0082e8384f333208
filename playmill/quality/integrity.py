"""Integrity checks for null, duplicate and orphan keys and count mismatches, which silently distort the marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.plans.per_game import max_per_id


def audit_key(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of integrity metrics for ``key`` per table. The first table is the parent of the others.

    A single aggregation counts rows per key value across all tables, so orphan detection needs no join.
    """
    parent, *_ = tables
    occurrences = (
        df.select(key, F.lit(name).alias("found_in")) for name, df in tables.items()
    )
    key_counts = (
        reduce(DataFrame.unionByName, occurrences)
        .groupBy(key)
        .agg(*(F.count_if(F.col("found_in") == name).alias(name) for name in tables))
    )
    has_key = F.col(key).isNotNull()

    def build_metrics(table_name: str) -> Column:
        row_count, zero = F.col(table_name), F.lit(0)
        orphan_count = F.coalesce(
            F.sum(F.when(has_key & (F.col(parent) == 0), row_count)), zero
        )
        return F.struct(
            F.lit(f"{table_name}.{key}").alias("key_name"),
            F.coalesce(F.sum(row_count), zero).alias("row_count"),
            F.coalesce(F.sum(F.when(~has_key, row_count)), zero).alias("null_count"),
            F.count_if(has_key & (row_count > 0)).alias("distinct_count"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_count"),
            F.coalesce(F.max(F.when(has_key, row_count)), zero).alias("max_rows"),
            (
                F.lit(None).cast("bigint") if table_name == parent else orphan_count
            ).alias("orphan_count"),
        )

    return key_counts.agg(
        F.array(*map(build_metrics, tables)).alias("findings")
    ).select(F.inline("findings"))


def reconcile_review_counts(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return users whose reported review count differs from their distinct review count, with a ``status``."""
    reported_counts = max_per_id(users, "user_id", "reviews").select(
        "user_id",
        F.col("reviews").alias("stated_reviews"),
        F.lit(True).alias("is_known"),
    )
    reviews_with_user = reviews.filter(not_null("user_id"))
    actual_counts = reviews_with_user.groupBy("user_id").agg(
        F.count_distinct("review_id").alias("found_reviews")
    )
    status = (
        F.when(F.col("is_known").isNull(), "unknown_user")
        .when(F.col("stated_reviews").isNull(), "unstated")
        .when(F.col("found_reviews") < F.col("stated_reviews"), "fewer")
        .when(F.col("found_reviews") > F.col("stated_reviews"), "more")
    )
    return (
        reported_counts.join(actual_counts, "user_id", "full")
        .fillna({"found_reviews": 0})
        .select("user_id", "stated_reviews", "found_reviews", status.alias("status"))
        .filter(not_null("status"))
    )


def key_integrity_audit(
    games: DataFrame, metadata: DataFrame, users: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count null, duplicate and orphan game, user and review ids in every table that has them."""
    audits = [
        audit_key(
            "app_id",
            {"games": games, "games_metadata": metadata, "recommendations": reviews},
        ),
        audit_key("user_id", {"users": users, "recommendations": reviews}),
        audit_key("review_id", {"recommendations": reviews}),
    ]
    return reduce(DataFrame.unionByName, audits)
