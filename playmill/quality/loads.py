"""Load summaries and post-load table profiling."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.errors import RejectedRecordError
from playmill.functions.fields import quoted
from playmill.functions.temporal import calendar_day
from playmill.operators import skew
from playmill.plans import staging
from playmill.schemas import STAGING
from playmill.session import create_local_dataframe, run_concurrently
from playmill.sources.delivery import validate_delivery
from playmill.sources.inputs import Input
from playmill.sources.tables import LoadReport, Table
from playmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PLAIN_TYPE_NAMES = {"bigint": "integer", "double": "float", "string": "text"}


def load_summary(spark: SparkSession, reports: Mapping[str, LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame with one row per ``table_name``."""
    counts = {
        field.name: [getattr(report, field.name) for report in reports.values()]
        for field in fields(LoadReport)
    }
    return create_local_dataframe(spark, table_name=list(reports), **counts)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's inferred type, row count and null count for a table loaded without a declared schema."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(_PLAIN_TYPE_NAMES.get(data_type, data_type)).alias("inferred_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(name))).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def count_values(df: DataFrame) -> DataFrame:
    """Return the row count, null count and distinct non-null count for each column, in column order.

    All counts are exact. Estimates are only used to find low-cardinality columns whose values fit in one task.
    Those share one aggregation; each other column is counted separately, with parallelism scaled to the row count.
    """
    columns = [quoted(name) for name in df.columns]
    row_count, null_counts, approx_distinct_counts = df.agg(
        F.count("*"),
        F.array(*(F.count_if(F.isnull(column)) for column in columns)),
        F.array(*(F.approx_count_distinct(column, 0.1) for column in columns)),
    ).first()

    def build_column_stats(position: int, distinct_count: Column) -> Column:
        return F.struct(
            F.lit(position).alias("column_position"),
            F.lit(df.columns[position]).alias("column_name"),
            F.lit(row_count).cast("bigint").alias("row_count"),
            F.lit(null_counts[position]).cast("bigint").alias("null_count"),
            distinct_count.alias("distinct_count"),
        )

    low_cardinality_aggs, stats_dfs = [], []
    for position, column in enumerate(columns):
        if approx_distinct_counts[position] * len(columns) <= skew.KEYS_PER_TASK:
            low_cardinality_aggs.append(
                build_column_stats(position, F.count_distinct(column))
            )
        else:
            value_counts = skew.count_keys(
                df.select(column).toDF("value").filter("value IS NOT NULL"), row_count
            )
            stats_dfs.append(
                value_counts.agg(
                    F.array(build_column_stats(position, F.count("*"))).alias("columns")
                )
            )
    if low_cardinality_aggs:
        stats_dfs.append(df.agg(F.array(*low_cardinality_aggs).alias("columns")))
    counts = reduce(DataFrame.union, stats_dfs).select(F.inline("columns"))
    return counts.coalesce(1).sortWithinPartitions("column_position")


def rows_per_day(table: Table, column: str) -> DataFrame:
    """Count stored rows per day, including null dates. Useful for detecting swapped days and months."""
    by_day = table.read().groupBy(
        F.lit(table.name).alias("table_name"), calendar_day(column).alias("stored_day")
    )
    return by_day.agg(F.count("*").alias("row_count"))


def load_files_atomically(warehouse: Warehouse, delivery_dir: str) -> DataFrame:
    """Load each file of a delivery atomically and independently of the others.

    Return the ``status``, ``first_bad_record`` number (for aborted loads) and ``rows_stored`` per ``table_name``.
    """
    loaders = {
        "games": staging.load_games,
        "users": staging.load_users,
        "recommendations": staging.load_reviews,
        "metadata": staging.load_metadata,
    }

    def try_load(name: str, source: Input) -> DataFrame:
        first_bad_record = None
        try:
            loaders[name](warehouse, source, fail_on_reject=True)
        except RejectedRecordError as error:
            logger.warning("%s", error)
            first_bad_record = error.record_number
        return (
            warehouse.table(STAGING, name)
            .read()
            .agg(
                F.lit(name).alias("table_name"),
                F.lit("stopped" if first_bad_record else "loaded").alias("status"),
                F.lit(first_bad_record).cast("bigint").alias("first_bad_record"),
                F.count("*").alias("rows_stored"),
            )
        )

    load_tasks = {
        name: partial(try_load, name, source)
        for name, source in validate_delivery(warehouse.spark, delivery_dir).items()
    }
    return reduce(
        DataFrame.union, run_concurrently(warehouse.spark, load_tasks).values()
    )
