"""Read and write warehouse tables. Each table supports one writer at a time.

A ``Table`` is written by dynamic partition overwrite: Spark stages the output and commits it only when the job
succeeds. A failed load therefore leaves the existing table intact, and readers never see a partial write.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TYPE_CHECKING

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.errors import (
    ColumnMismatchError,
    InvalidNameError,
    MissingTableError,
    RejectedRecordError,
)
from playmill.operators.screening import (
    COPIES,
    FILTERED,
    IS_RAGGED,
    LOAD_ID,
    LOADED,
    OUTCOME,
    REASON,
    RECORD,
    REJECTED,
    REJECTION_NOTICE,
    RESERVED_COLUMNS,
    raise_on_reject,
    get_outcome,
)
from playmill.schemas import QUARANTINE, STATE, text_columns
from playmill.session import default_setting
from playmill.sources import files

if TYPE_CHECKING:
    from playmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = text_columns([REASON, RECORD])
_LOAD_ID_PATTERN = r"[\w.-]+"
_TARGET_LOAD = "playmill_target_load"


@dataclass(frozen=True)
class LoadReport:
    """Row counts by outcome for one load. ``rows_ragged`` counts loaded rows with missing or extra fields."""

    rows_read: int
    rows_filtered: int
    rows_rejected: int
    rows_loaded: int
    rows_ragged: int = 0

    @property
    def rows_submitted(self) -> int:
        """Number of valid records that passed all filters."""
        return self.rows_read - self.rows_filtered - self.rows_rejected

    @property
    def rows_repeated(self) -> int:
        """Number of submitted records dropped as duplicates, either by full row or by key."""
        return self.rows_submitted - self.rows_loaded

    def __str__(self) -> str:
        return (
            f"{self.rows_read} read, {self.rows_filtered} filtered, {self.rows_rejected} rejected, "
            f"{self.rows_submitted} submitted, {self.rows_loaded} loaded"
        ) + (
            f" ({self.rows_ragged} with the wrong number of fields)"
            if self.rows_ragged
            else ""
        )


def validate_name(name: str, pattern: str = r"\w+") -> str:
    """Return the name if it is safe to use in paths and SQL, otherwise raise ``InvalidNameError``."""
    if not re.fullmatch(pattern, name, re.ASCII):
        raise InvalidNameError(
            f"{name!r} can't be used as a name: it must match {pattern}"
        )
    return name


@contextmanager
def _writer(rows: DataFrame, *partition_by: str) -> Iterator[DataFrameWriter]:
    """Yield a writer that uses concurrent output file writers to avoid Spark's per-task sort by partition.

    Merges and rebuilds rewrite tables frequently, so the codec defaults to Zstandard unless the session sets one.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    with default_setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"):
        yield rows.write.partitionBy(*partition_by).option("compression", codec)


def _swap_in(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``, committing once all rows are written."""
    with _writer(rows, *partition_by) as writer:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            folder
        )


class Table:
    """A table with a quarantine for rejected records. Writes accept rows with or without screening columns.

    Appended rows and rows assigned to a load are partitioned by load ID, so each load can be rewritten independently.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.layer = validate_name(layer)
        self.name = validate_name(name)
        self.folder = f"{warehouse.root}/{layer}/{name}"
        self.rows_folder = f"{self.folder}/{OUTCOME}={LOADED}"
        self._declared = schema
        self._catalog_name = f"{warehouse.name}_{layer}.{name}"

    def exists(self) -> bool:
        """Return whether the table has ever been written successfully."""
        return self.warehouse.is_published(self._catalog_name) or files.has_data(
            self.spark, self.rows_folder
        )

    def sql_name(self) -> str:
        """Return the table's qualified name, registering it in the catalog if needed."""
        if not self.warehouse.is_published(self._catalog_name):
            if not self.exists():
                raise MissingTableError(
                    f"{self.layer}.{self.name} has not been built in {self.warehouse.root}"
                )
            self._publish(
                self.spark.read.parquet(self.rows_folder, recursiveFileLookup=True)
            )
        return self._catalog_name

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.sql_name())

    def version(self) -> str:
        """Return a hash of the table's file paths, which changes on every write."""
        return hashlib.sha256(
            "\n".join(sorted(self.read().inputFiles())).encode()
        ).hexdigest()

    def replace(self, rows: DataFrame, *, fail_on_reject: bool = False) -> LoadReport:
        """Overwrite the table and its quarantine.

        With ``fail_on_reject``, a rejected record raises ``RejectedRecordError`` and leaves both unchanged.
        """
        self.finish_pending()
        report = self._write(rows, [OUTCOME], fail_on_reject)
        if not report.rows_loaded:
            self._write_nothing(rows.drop(*RESERVED_COLUMNS).schema, self.rows_folder)
        if not report.rows_rejected and files.exists(
            self.spark, self._quarantine_folder
        ):
            self._write_nothing(_QUARANTINE_COLUMNS, self._quarantine_folder)
            self.publish_quarantine()
        self._publish(rows)
        return report

    def append(
        self,
        rows: DataFrame,
        *,
        load_id: str | None = None,
        quarantine_id: str | None = None,
        fail_on_reject: bool = False,
    ) -> LoadReport:
        """Append rows in a single commit, creating the table if it doesn't exist.

        Passing a ``load_id`` makes the append idempotent: a rerun overwrites the rows previously written with
        that ID. ``quarantine_id`` does the same for rejected records only.
        """
        self.finish_pending()
        load_id = validate_name(load_id or uuid.uuid4().hex, _LOAD_ID_PATTERN)
        quarantine_id = validate_name(quarantine_id or load_id, _LOAD_ID_PATTERN)
        partition_value = F.when(
            get_outcome(rows) == REJECTED, quarantine_id
        ).otherwise(load_id)
        incoming_df = rows.drop(*RESERVED_COLUMNS)
        existing_df = self.read() if self.exists() else None
        if existing_df is not None and dict(existing_df.dtypes) != dict(
            incoming_df.dtypes
        ):
            raise ColumnMismatchError(
                f"{self.layer}.{self.name} has columns {existing_df.dtypes}, not {incoming_df.dtypes}"
            )
        report = self._write(
            rows.withColumn(LOAD_ID, partition_value),
            [OUTCOME, LOAD_ID],
            fail_on_reject,
        )
        if existing_df is not None:
            self.spark.catalog.refreshTable(self._catalog_name)
            return report
        if not report.rows_loaded:
            self._write_nothing(incoming_df.schema, self.rows_folder)
        self._publish(rows)
        return report

    def clear(self) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if self.exists():
            self._write_nothing(self.read().schema, self.rows_folder)
            self.spark.catalog.refreshTable(self._catalog_name)

    def has_load(self, load_id: str) -> bool:
        """Return whether a partition exists for this load ID."""
        return files.exists(self.spark, self._load_folder(load_id))

    def read_load(self, load_id: str) -> DataFrame:
        """Read only the rows appended with this load ID."""
        table_df = self.read()
        if not self.has_load(load_id):
            return table_df.limit(0)
        return self.spark.read.schema(table_df.schema).parquet(
            self._load_folder(load_id)
        )

    def has_unfiled_rows(self) -> bool:
        """Return whether any data files are outside the load partitions, as is the case after ``replace``."""
        return files.has_data(self.spark, self.rows_folder, "part-*")

    def read_filed(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given loads (default: all rows), adding ``LOAD_ID``, which is null outside load partitions."""
        folders = (
            [self.rows_folder]
            if load_ids is None
            else [self._load_folder(load_id) for load_id in load_ids]
        )
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        df = self.spark.read.schema(self.read().schema).parquet(
            *existing_folders, recursiveFileLookup=True
        )
        load_id = F.regexp_extract(
            "_metadata.file_path", f"/{LOAD_ID}=([^/]+)/[^/]+$", 1
        )
        return df.withColumn(LOAD_ID, F.nullif(load_id, F.lit("")))

    def add_to_loads(self, rows: DataFrame) -> None:
        """Append rows to their ``LOAD_ID`` partitions, creating the table if it doesn't exist."""
        self.finish_pending()
        with _writer(rows.hint("rebalance", LOAD_ID), LOAD_ID) as writer:
            writer.mode("append").parquet(self.rows_folder)
        self._publish(rows)

    def rewrite_loads(self, rows: DataFrame, load_ids: Collection[str]) -> None:
        """Overwrite the given load partitions with ``rows``, partitioned by their ``LOAD_ID`` column.

        Data outside the load partitions is dropped, so it must be included in ``rows``, which may be derived from
        the table itself. Partitions are replaced one at a time and an interruption could lose one, so the rows are
        staged in a pending table until all partitions are committed.
        """
        self._pending.replace(rows.withColumnRenamed(LOAD_ID, _TARGET_LOAD))
        files.write_text(self.spark, self._pending_note, json.dumps(sorted(load_ids)))
        self.finish_pending()

    def finish_pending(self) -> None:
        """Complete an interrupted ``rewrite_loads``. Call this before any read-modify-write of the table."""
        manifest = (
            files.read_text(self.spark, self._pending_note)
            if files.exists(self.spark, self._pending_note)
            else ""
        )
        # An empty manifest means the rewrite completed; a truncated one means it never started.
        if not manifest.endswith("]"):
            return
        df = self._pending.read().withColumnRenamed(_TARGET_LOAD, LOAD_ID)
        observation = Observation()
        observed_df = df.hint("rebalance", LOAD_ID).observe(
            observation, F.collect_set(LOAD_ID).alias("load_ids")
        )
        if self.has_unfiled_rows():
            with _writer(observed_df, LOAD_ID) as writer:
                writer.option("partitionOverwriteMode", "static").mode(
                    "overwrite"
                ).parquet(self.rows_folder)
        else:
            _swap_in(observed_df, self.rows_folder, LOAD_ID)
        for load_id in set(json.loads(manifest)) - set(observation.get["load_ids"]):
            self._write_nothing(
                df.drop(LOAD_ID).schema,
                self._load_folder(validate_name(load_id, _LOAD_ID_PATTERN)),
            )
        self._publish(df)
        files.write_text(self.spark, self._pending_note, "")
        self._pending.clear()

    def quarantine(self) -> DataFrame:
        """Return the raw rejected records with their rejection reasons."""
        folders = (
            [self._quarantine_folder]
            if files.exists(self.spark, self._quarantine_folder)
            else []
        )
        return self.spark.read.schema(_QUARANTINE_COLUMNS).parquet(
            *folders, recursiveFileLookup=True
        )

    def publish_quarantine(self) -> None:
        """Register the quarantine table in the catalog."""
        self.warehouse.publish(
            QUARANTINE,
            f"{self.layer}_{self.name}",
            self._quarantine_folder,
            _QUARANTINE_COLUMNS,
        )

    @property
    def _quarantine_folder(self) -> str:
        return f"{self.folder}/{OUTCOME}={REJECTED}"

    @property
    def _pending(self) -> Table:
        return self.warehouse.table(STATE, f"pending_{self.layer}_{self.name}")

    @property
    def _pending_note(self) -> str:
        return f"{self.folder}/_pending_loads.json"

    def _load_folder(self, load_id: str) -> str:
        return f"{self.rows_folder}/{LOAD_ID}={load_id}"

    def _publish(self, rows: DataFrame) -> None:
        schema = self._declared or rows.drop(*RESERVED_COLUMNS).schema
        self.warehouse.publish(self.layer, self.name, self.rows_folder, schema)

    def _write_nothing(self, schema: StructType, folder: str) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips partitions with no incoming rows."""
        empty_df = self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        empty_df.write.mode("overwrite").parquet(folder)

    def _write(
        self, rows: DataFrame, partition_by: list[str], fail_on_reject: bool
    ) -> LoadReport:
        rows = raise_on_reject(rows) if fail_on_reject else rows
        outcome = F.col(OUTCOME)
        copy_count = F.col(COPIES) if COPIES in rows.columns else F.lit(1)
        is_ragged = F.col(IS_RAGGED) if IS_RAGGED in rows.columns else F.lit(False)
        observation = Observation()
        df = rows.withColumn(OUTCOME, get_outcome(rows)).observe(
            observation,
            F.sum(copy_count).alias("rows_read"),
            F.sum(F.when(outcome == FILTERED, copy_count)).alias("rows_filtered"),
            F.count_if(outcome == REJECTED).alias("rows_rejected"),
            F.count_if(outcome == LOADED).alias("rows_loaded"),
            F.count_if((outcome == LOADED) & is_ragged).alias("rows_ragged"),
        )
        try:
            _swap_in(
                df.filter(outcome.isin(LOADED, REJECTED)).drop(COPIES, IS_RAGGED),
                self.folder,
                *partition_by,
            )
        except (PySparkException, Py4JJavaError) as error:
            if rejection := re.search(
                rf"USER_RAISED_EXCEPTION\] {REJECTION_NOTICE}(.*?) SQLSTATE",
                str(error),
                re.S,
            ):
                raise RejectedRecordError(
                    f"{self.layer}.{self.name}: {rejection[1]}"
                ) from error
            raise
        report = LoadReport(
            **{name: count or 0 for name, count in observation.get.items()}
        )
        if report.rows_rejected:
            self.publish_quarantine()
        logger.info("%s.%s: %s", self.layer, self.name, report)
        return report
