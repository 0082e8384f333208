"""Parallel JDBC reads and writes for relational databases."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from playmill.errors import LoadMismatchError, MissingSettingError
from playmill.functions.fields import quoted
from playmill.functions.temporal import whole_seconds
from playmill.sources import scratch

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.playmill.jdbc."

# Avoid a log file in the working directory, and serialize writers with table locks instead of millions of row locks.
_EMBEDDED_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark JDBC options, such as ``user`` and ``password``.

    At most ``max_connections`` tasks connect concurrently, each transferring ``batch_rows`` rows per round trip.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """The database that ``spark.playmill.jdbc.url`` names; other settings with that prefix are its options.

        A local session without the setting gets an in-memory Derby database inside its own process.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(settings.pop("url"), settings)
        if not scratch.is_single_process(spark):
            raise MissingSettingError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        for name, value in _EMBEDDED_DERBY_PROPERTIES.items():
            spark._jvm.java.lang.System.setProperty(name, value)
        return cls("jdbc:derby:memory:playmill;create=true")

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a JDBC reader configured for this database."""
        reader = spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.batch_rows, preferTimestampNTZ=True
        )
        return reader.options(**self.options)

    def writer(self, rows: DataFrame, table: str) -> DataFrameWriter:
        """Return a JDBC writer configured to write ``rows`` to ``table`` in this database."""
        write_options = {
            "batchsize": self.batch_rows,
            "numPartitions": self.max_connections,
        }
        return (
            rows.write.format("jdbc")
            .options(url=self.url, dbtable=table, **write_options)
            .options(**self.options)
        )

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect, since Spark creates columns with quoted identifiers."""
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def _to_jdbc_compatible(rows: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds and serialize arrays, which many databases don't support, as JSON strings."""
    converters = {TimestampNTZType: whole_seconds, ArrayType: F.to_json}
    columns_to_convert = [
        column for column in rows.schema if type(column.dataType) in converters
    ]
    return rows.withColumns(
        {
            column.name: converters[type(column.dataType)](quoted(column.name))
            for column in columns_to_convert
        }
    )


def append_rows(rows: DataFrame, database: Database, table: str) -> None:
    """Append rows, creating the table if needed. A task that is retried after committing writes duplicates."""
    database.writer(_to_jdbc_compatible(rows), table).mode("append").save()


def bulk_load(
    rows: DataFrame, database: Database, table: str, schema: StructType
) -> int:
    """Drop and recreate a table with the given schema, load the rows and return the row count.

    Each task commits independently, so a task that is retried after committing writes duplicates. The row count is
    therefore verified, and on a mismatch the load is retried once before ``LoadMismatchError`` is raised.
    """
    # Spark can't cast to VARCHAR, so write those columns as strings and declare their types separately.
    varchar_columns = [
        column for column in schema if isinstance(column.dataType, VarcharType)
    ]
    write_types = {
        column.name: StringType() if column in varchar_columns else column.dataType
        for column in schema
    }
    typed_df = _to_jdbc_compatible(
        rows.select(
            [
                F.col(quoted(name)).cast(data_type)
                for name, data_type in write_types.items()
            ]
        )
    )
    writer = database.writer(typed_df, table).mode("overwrite")
    if varchar_columns:
        column_definitions = (
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in varchar_columns
        )
        writer = writer.option("createTableColumnTypes", ", ".join(column_definitions))

    source_count = typed_df.count()
    for _ in range(2):
        writer.save()
        (target_count,) = read_query(
            rows.sparkSession, database, f"SELECT COUNT(*) AS stored_rows FROM {table}"
        ).first()
        if target_count == source_count:
            logger.info("%s: %d rows loaded", table, source_count)
            return source_count
        logger.warning(
            "%s: sent %d rows but found %d", table, source_count, target_count
        )
    raise LoadMismatchError(
        f"{table} holds {target_count} rows after {source_count} were sent"
    )


def read_query(
    spark: SparkSession, database: Database, query: str, *, split_by: str | None = None
) -> DataFrame:
    """Read the result of a database query into a DataFrame.

    Set ``split_by`` to a numeric result column to read range partitions in parallel. The first and last ranges
    are unbounded and the first also includes nulls, so every row is read exactly once.
    """
    reader = database.reader(spark).option("dbtable", f"({query}) query_result")
    if split_by is None:
        return reader.load()
    column = database.quote(spark, split_by)
    bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM ({query}) whole_result"
    lower_bound, upper_bound = read_query(spark, database, bounds_query).first()
    if lower_bound is None:
        return reader.load()
    return reader.options(
        partitionColumn=split_by,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=database.max_connections,
    ).load()
