"""Tests for warehouse tables, scratch space and exports."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.errors import InvalidNameError, MissingSettingError, MissingTableError
from playmill.operators.conversion import convert_for_insert
from playmill.operators.screening import LOAD_ID
from playmill.schemas import CORE, CORE_GAMES, MART, REVIEWS
from playmill.session import default_setting
from playmill.sources import scratch
from playmill.sources.csv_files import export_csv
from playmill.sources.dataset import Dataset
from playmill.sources.jdbc import Database
from playmill.sources.tables import LoadReport
from playmill.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.datasets import create_df
from tests.measuring import measured

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain_session(spark, configure):
    """Restore Spark's default partitioned write behavior to simulate a caller-provided session."""
    configure(MAX_FILE_WRITERS_KEY, "0")
    spark.conf.unset(MAX_FILE_WRITERS_KEY)


def validate_ids(spark, *raw_ids):
    return convert_for_insert(
        create_df(spark, "id string", [(raw_id,) for raw_id in raw_ids]),
        StructType.fromDDL("id bigint"),
    )


def test_writes_table_and_quarantine_without_buffering_rows(
    spark, warehouse, plain_session
):
    raw_df = spark.range(300, numPartitions=1).selectExpr(
        "array('7', 'x', NULL)[id % 3] AS id"
    )
    table = warehouse.table(CORE, "numbers")
    validated = convert_for_insert(raw_df, StructType.fromDDL("id bigint"))
    with measured(spark) as metrics:
        assert (
            table.replace(validated)
            == table.append(validated, quarantine_id="other")
            == LoadReport(300, 0, 100, 200)
        )
    assert not any(metrics.held_bytes)
    assert_rows(table.read(), [(7,), (None,)] * 200)
    assert table.quarantine().count() == 200
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_task_can_write_more_load_partitions_than_max_open_writers(
    spark, warehouse, plain_session
):
    rows = [(row_id, f"load-{row_id % 20}") for row_id in range(100)]
    table = warehouse.table(CORE, "numbers")
    table.add_to_loads(create_df(spark, f"id int, {LOAD_ID} string", rows))
    assert_rows(table.read_filed(), rows)


def test_default_setting_persists_until_last_context_exits_and_respects_explicit_config(
    spark, plain_session
):
    with pytest.raises(InterruptedError), ExitStack() as stack:
        with default_setting(spark, MAX_FILE_WRITERS_KEY):
            stack.enter_context(default_setting(spark, MAX_FILE_WRITERS_KEY))
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "4"
        raise InterruptedError
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    spark.conf.set(MAX_FILE_WRITERS_KEY, "0")
    with default_setting(spark, MAX_FILE_WRITERS_KEY):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == "0"


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.table(MART, "numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df)
        assert_rows(
            Warehouse(spark, warehouse.root, warehouse.name)
            .table(MART, "numbers")
            .read(),
            [(0,), (1,)],
        )


def test_replace_overwrites_quarantine_and_allows_empty_results(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    assert table.replace(validate_ids(spark, "1", "x")) == LoadReport(2, 0, 1, 1)
    assert spark.table(f"{warehouse.name}_quarantine.core_numbers").count() == 1
    table.replace(validate_ids(spark, "y", "z"))
    assert (table.read().count(), table.quarantine().count()) == (0, 2)
    table.replace(validate_ids(spark, "2"))
    assert (table.read().count(), table.quarantine().count()) == (1, 0)


def test_append_is_idempotent_per_load_id_and_replace_clears_load_ids(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    for load_id in ("monday", "monday", "tuesday"):
        table.append(validate_ids(spark, "1", "x"), load_id=load_id)
    assert (
        table.read().count(),
        table.quarantine().count(),
        table.read_load("monday").count(),
    ) == (2, 2, 1)
    table.replace(spark.range(1))
    assert not table.has_load("monday")
    assert_rows(table.read(), [(0,)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="has columns"):
        table.append(spark.range(1).select(F.col("id").cast("int")))


def test_reopened_warehouse_discovers_tables_from_files(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    Warehouse(spark, root, "first_run").table(CORE, "numbers").append(
        validate_ids(spark, "1", "x")
    )
    reopened = Warehouse(spark, root, "second_run")
    assert_rows(
        spark.sql(f"SELECT * FROM {reopened.table(CORE, 'numbers').sql_name()}"), [(1,)]
    )
    with pytest.raises(MissingTableError):
        reopened.table(CORE, "other").read()


def test_table_existence_check_ignores_uncommitted_output(warehouse):
    table = warehouse.table(CORE, "numbers")
    Path(urlparse(table.rows_folder).path, "_temporary").mkdir(parents=True)
    assert not table.exists()


def test_new_session_can_register_all_tables_and_quarantines(spark, warehouse):
    warehouse.table(CORE, "numbers").append(validate_ids(spark, "1", "x"))
    warehouse.table(MART, "parts").add_to_loads(
        create_df(spark, f"id int, {LOAD_ID} string", [(1, "a"), (3, "b")])
    )
    Warehouse(spark, warehouse.root, "discovered").publish_stored_tables()
    assert_rows(spark.table("discovered_core.numbers"), [(1,)])
    assert_rows(
        spark.table("discovered_quarantine.core_numbers"),
        [("id is not a valid bigint", '{"id":"x"}')],
    )
    assert_rows(spark.table("discovered_mart.parts"), [(1,), (3,)])


def test_warehouses_with_same_name_and_different_roots_are_isolated(spark, tmp_path):
    tables = [
        Warehouse(spark, str(tmp_path / root), "shared_name").table(CORE, "numbers")
        for root in ("a", "b")
    ]
    for num_rows, table in enumerate(tables, start=1):
        table.replace(spark.range(num_rows))
    assert [table.read().count() for table in tables] == [1, 2]


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.name}_core")
    spark.range(3).write.saveAsTable(f"{warehouse.name}_core.numbers")
    with pytest.raises(InvalidNameError):
        warehouse.table(CORE, "numbers").replace(spark.range(1))
    assert spark.table(f"{warehouse.name}_core.numbers").count() == 3


def test_missing_dataset_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Dataset(spark, tmp_path).as_staging("games")


def test_catalog_preserves_declared_types(spark, warehouse):
    table = warehouse.table(CORE, "titles", CORE_GAMES[:2])
    table.replace(create_df(spark, "app_id bigint, title string", [(1, "a")]))
    assert (
        spark.sql(f"DESCRIBE {table.sql_name()}").collect()[1]["data_type"]
        == "varchar(255)"
    )


@pytest.mark.parametrize("name", ["../elsewhere", "a b", "a;b", ""])
def test_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="name"):
        warehouse.table(CORE, name)


def test_rewrite_overwrites_or_clears_only_selected_loads(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    table.add_to_loads(
        create_df(spark, f"id int, {LOAD_ID} string", enumerate("abcd", start=1))
    )
    table.rewrite_loads(
        table.read_filed(["a"]).withColumn("id", F.col("id") + 10), ["a", "b", "d"]
    )
    assert_rows(table.read(), [(11,), (3,)])
    reopened = Warehouse(spark, warehouse.root, "reopened").table(CORE, "numbers")
    assert_rows(reopened.read_filed(), [(11, "a"), (3, "c")])


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    mock_spark = Mock(conf={"spark.sql.warehouse.dir": "file:/catalog"})
    (
        mock_spark.sparkContext.getCheckpointDir.return_value,
        mock_spark.sparkContext.master,
    ) = (None, "local[2]")
    assert scratch.get_scratch_root(mock_spark) == "file:/catalog"
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
    monkeypatch.setattr(scratch, "is_single_process", lambda session: False)
    with pytest.raises(MissingSettingError, match="jdbc.url"):
        Database.from_settings(spark)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
        for file in materialized_df.inputFiles()
    )


def test_scope_deletes_only_its_own_folders_even_on_error(spark):
    before_scope = scratch.create_scratch_folder(spark, "test")
    with pytest.raises(InterruptedError), scratch.scope():
        in_scope = scratch.create_scratch_folder(spark, "test")
        raise InterruptedError
    after_scope = scratch.create_scratch_folder(spark, "test")
    assert [
        Path(urlparse(folder).path).exists()
        for folder in (before_scope, in_scope, after_scope)
    ] == [True, False, True]


def test_export_writes_headerless_csv_and_overwrites_previous_export(spark, tmp_path):
    review = (
        2**53 + 1,
        0,
        -1,
        datetime(2021, 3, 14, 2, 30, 0, 999_999),
        True,
        0.1 + 0.2,
        7,
        8,
    )
    export_csv(create_df(spark, REVIEWS, [review] * 3), str(tmp_path))
    export_csv(create_df(spark, REVIEWS, [review, {}]), str(tmp_path))
    lines = sorted(
        line
        for file in tmp_path.glob("*.csv")
        for line in file.read_text().splitlines()
    )
    assert lines == [
        ",,,,,,,",
        "9007199254740993,0,-1,2021-03-14 02:30:00,true,0.30000000000000004,7,8",
    ]


@pytest.mark.parametrize("name", ["notes.txt", ".hidden", "_private"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).touch()
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(target))
    assert (tmp_path / name).exists()
