"""Pre-load checks on a delivery: column profiling, cleaning audits and change detection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from playmill.functions.fields import (
    is_missing,
    parse_field,
    parse_integer,
    parse_number,
)
from playmill.functions.nulls import not_null
from playmill.operators import cleaning, screening
from playmill.operators.conversion import convert_strictly
from playmill.operators.dedupe import last_by_key
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import max_per_id
from playmill.plans.staging import validate_reviews, validate_tag_lists
from playmill.schemas import DATED_GAMES, QUARANTINE, REVIEWS, USERS
from playmill.session import create_local_dataframe
from playmill.sources.delivery import Delivery
from playmill.sources.scratch import materialize
from playmill.sources.warehouse import Warehouse

CLEANING_REMOVALS = "cleaning_removals"


def _csv_files(delivery: Delivery) -> dict[str, tuple[DataFrame, StructType]]:
    """Return each CSV file's records and expected schema, keyed by the table name used in reports."""
    return {
        "raw_games": (delivery.games, DATED_GAMES),
        "raw_recommendations": (delivery.reviews, REVIEWS),
        "raw_users": (delivery.users, USERS),
    }


def _check_each_file(
    delivery: Delivery, check: Callable[[DataFrame, StructType], DataFrame]
) -> DataFrame:
    results = (
        check(records, schema).select(F.lit(name).alias("table_name"), "*")
        for name, (records, schema) in _csv_files(delivery).items()
    )
    return reduce(DataFrame.unionByName, results)


def _is_parseable(text_col: str, index: Column, schema: StructType) -> Column:
    """Check whether a value parses as the type of the column at ``index``. Integer columns accept any number."""
    indices_by_type: dict[DataType, list[int]] = {}
    for position, field in enumerate(schema):
        dtype = (
            DoubleType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        indices_by_type.setdefault(dtype, []).append(position)
    checks = (
        F.when(index.isin(indices), parse_field(text_col, dtype).isNotNull())
        for dtype, indices in indices_by_type.items()
    )
    return F.coalesce(*checks)


def profile_columns(records: DataFrame, schema: StructType) -> DataFrame:
    """Return each column's row count, missing, unparseable and distinct value counts, and maximum value length.

    All columns are profiled in a single scan, and each distinct value is validated once.
    """
    index = F.col("index")
    value_count = F.col("fields")
    frequencies = (
        records.select(F.posexplode(F.array(*schema.names)).alias("index", "text"))
        .groupBy("index", "text")
        .agg(F.count("*").alias("fields"))
    )
    # Add an uncounted placeholder row per column so that a file with no records reports zeros.
    placeholders = create_local_dataframe(
        records.sparkSession, index=range(len(schema))
    )
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("missing", is_missing("text"))
        .groupBy(F.lit(schema.names)[index].alias("column_name"))
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(F.col("missing"), value_count)).alias("missing_count"),
            F.sum(
                F.when(
                    ~F.col("missing") & ~_is_parseable("text", index, schema),
                    value_count,
                )
            ).alias("unreadable_count"),
            F.count_if(~F.col("missing")).alias("distinct_count"),
            F.max(F.when(~F.col("missing"), F.length("text"))).alias("max_length"),
        )
        .fillna(0, ["row_count", "missing_count", "unreadable_count"])
    )


def profile_delivery(delivery: Delivery) -> DataFrame:
    """Profile the columns of all three CSV files."""
    return _check_each_file(delivery, profile_columns)


def count_rejections(delivery: Delivery) -> DataFrame:
    """Dry-run the strict loads and count the records each would quarantine, grouped by first failure reason."""
    validated = {
        "raw_recommendations": validate_reviews(delivery.reviews),
        "raw_users": convert_strictly(delivery.users, USERS),
        "raw_metadata": validate_tag_lists(delivery.metadata),
    }
    reasons = reduce(
        DataFrame.union,
        (df.select(F.lit(name), screening.REASON) for name, df in validated.items()),
    )
    rejections = screening.with_pushdown_barrier(
        reasons.toDF("table_name", "reason")
    ).dropna()
    return rejections.groupBy("table_name", "reason").agg(
        F.count("*").alias("record_count")
    )


def audit_cleaning_removals(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Quarantine the records that cleaning would remove, labeled by step, and return counts per file and step."""
    trace = materialize(_check_each_file(delivery, cleaning.trace_cleaning))
    warehouse.table(QUARANTINE, CLEANING_REMOVALS).replace(
        trace.filter(F.col("step") != cleaning.KEPT)
    )
    steps = (
        cleaning.INCOMPLETE,
        cleaning.DUPLICATE,
        cleaning.UNCONVERTIBLE,
        cleaning.KEPT,
    )
    counts = [
        F.sum(F.when(F.col("step") == step, F.col("record_count"))).alias(
            f"{step}_count"
        )
        for step in steps
    ]
    placeholders = create_local_dataframe(
        warehouse.spark, table_name=list(_csv_files(delivery))
    )
    return (
        trace.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(F.sum("record_count").alias("rows_read"), *counts)
        .fillna(0)
    )


def price_changes(games: DataFrame, records: DataFrame) -> DataFrame:
    """Return incoming games that are ``new`` or whose price has ``changed``, using the last record per id."""
    incoming = (
        records.groupBy(parse_integer("app_id").alias("app_id"))
        .agg(F.max_by(parse_number("price_final"), "position").alias("new_price"))
        .filter(not_null("app_id"))
    )
    existing = max_per_id(games, "app_id", "price_final").select(
        "app_id",
        F.col("price_final").alias("old_price"),
        F.lit(True).alias("is_listed"),
    )
    has_changed = ~F.col("old_price").eqNullSafe(F.col("new_price"))
    status = F.when(F.col("is_listed").isNull(), "new").when(has_changed, "changed")
    joined = incoming.join(existing, "app_id", "left").withColumn("status", status)
    return joined.filter(not_null("status")).select(
        "app_id", "status", "old_price", "new_price"
    )


def review_changes(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Dry-run a review upsert and return the ``review_count`` of ``new``, ``unchanged`` and ``edited`` ids.

    Edits are grouped by ``changed_columns``. ``replaced_rows`` is the number of existing rows that would be replaced.
    """
    latest = materialize(
        last_by_key(
            screening.get_accepted_rows(validate_reviews(records, "position")),
            "review_id",
            "position",
        )
    )
    incoming = latest.select("review_id", F.struct(*REVIEWS.names).alias("delivered"))
    diffs = (
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("delivered")[name])), name)
        for name in REVIEWS.names
    )
    matched = (
        lookup_join(reviews, incoming, "review_id")
        .groupBy("review_id")
        .agg(
            F.concat_ws(",", *diffs).alias("changed_columns"),
            F.count("*").alias("stored_rows"),
        )
    )
    changed_columns = F.col("changed_columns")
    status = (
        F.when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "unchanged")
        .otherwise("edited")
    )
    return (
        latest.select("review_id")
        .join(matched, "review_id", "left")
        .groupBy(
            status.alias("status"),
            F.when(changed_columns != "", changed_columns).alias("changed_columns"),
        )
        .agg(
            F.count("*").alias("review_count"),
            F.coalesce(F.sum("stored_rows"), F.lit(0)).alias("replaced_rows"),
        )
    )
