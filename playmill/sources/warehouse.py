"""A warehouse of Parquet tables stored under one root folder and registered in the session catalog.

    <root>/<layer>/<table>/playmill_outcome=loaded/      catalog table <name>_<layer>.<table>
    <root>/<layer>/<table>/playmill_outcome=rejected/    catalog table <name>_quarantine.<layer>_<table>

The files are the source of truth: each session registers tables on first use, so no persistent metastore
is needed.
"""

from __future__ import annotations

import atexit
import uuid
from typing import ClassVar
from weakref import WeakValueDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from playmill.errors import InvalidNameError, MissingTableError
from playmill.functions.fields import quoted
from playmill.operators.screening import OUTCOME, REJECTED
from playmill.schemas import VIEWS
from playmill.sources import files, scratch
from playmill.sources.tables import Table, validate_name


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_sql_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(field.name)}: {_sql_type(field.dataType)}' for field in data_type)}>"
    return data_type.simpleString()


def _drop_temporary_namespaces(spark: SparkSession, name: str) -> None:
    """Drop temporary namespaces to avoid stale entries in a persistent metastore. No-op if the session is stopped."""
    if spark.sparkContext._jsc is not None:
        for namespace in spark.catalog.listDatabases(f"{name}_*"):
            spark.sql(f"DROP SCHEMA {namespace.name} CASCADE")


class Warehouse:
    """A collection of tables under ``root``, with catalog namespaces named ``<name>_<layer>``."""

    # The warehouse that last registered each table. Another warehouse with the same name may use a different location.
    _publishers: ClassVar[WeakValueDictionary[str, Warehouse]] = WeakValueDictionary()

    def __init__(self, spark: SparkSession, root: str, name: str = "playmill") -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = validate_name(name)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage for the lifetime of the application or active scratch scope."""
        warehouse = cls(
            spark,
            scratch.create_scratch_folder(spark, "warehouse"),
            f"playmill_{uuid.uuid4().hex[:12]}",
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temporary_namespaces, spark, warehouse.name)
        return warehouse

    def table(self, layer: str, name: str, schema: StructType | None = None) -> Table:
        """Return a handle to a table that may not exist yet. The schema defaults to that of the data written."""
        return Table(self, layer, name, schema)

    def replace_view(self, name: str, query: str) -> str:
        """Create or replace a view and return its qualified name."""
        view_name = f"{self._create_namespace(VIEWS)}.{validate_name(name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name

    def publish(self, layer: str, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet files at ``path`` as an external table, without copying them."""
        table = f"{self._create_namespace(layer)}.{validate_name(name)}"
        columns = ", ".join(
            f"{quoted(field.name)} {_sql_type(field.dataType)}" for field in schema
        )
        location = _sql_string_literal(files.qualify_path(self.spark, path))
        self._withdraw(table)
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
        )
        self._publishers[table] = self

    def publish_stored_tables(self) -> None:
        """Register every table and quarantine table found under the root."""
        folders = files.matching(self.spark, f"{self.root}/*/*/{OUTCOME}=*")
        if not folders:
            raise MissingTableError(f"The warehouse in {self.root} has not been built")
        for folder in folders:
            *_, layer, name, partition = folder.split("/")
            table = self.table(layer, name)
            if partition == f"{OUTCOME}={REJECTED}":
                table.publish_quarantine()
            elif table.exists():
                table.sql_name()

    def is_published(self, table: str) -> bool:
        """Return whether this warehouse owns the catalog entry for the qualified table name."""
        return self._publishers.get(table) is self

    def _withdraw(self, table: str) -> None:
        """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its data."""
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise InvalidNameError(
                f"{table} belongs to something else; give the warehouse another name"
            )
        self.spark.sql(f"DROP TABLE {table}")

    def _create_namespace(self, layer: str) -> str:
        namespace = f"{self.name}_{validate_name(layer)}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(f'{self.root}/{layer}')}"
        )
        return namespace
