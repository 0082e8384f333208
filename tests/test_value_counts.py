"""Tests for the per-column row, null and distinct counts of a stored table."""

from __future__ import annotations

import pytest

from playmill.quality.loads import count_values
from tests.measuring import measured


@pytest.mark.parametrize("per_task", [400, 1_000_000])
def test_counts_are_exact_with_nulls_signed_zeros_large_ids_and_skew(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(
        "playmill.operators.skew.KEYS_PER_TASK", per_task, raising=False
    )
    edge_case_expr = "array(0D, double('-0.0'), double('NaN'), NULL)[id % 4]"
    df = spark.range(4000).selectExpr(
        "id % 3 = 0 AS flag",
        "9007199254740992 + id DIV 2 AS `id.1`",
        f"IF(id < 8, {edge_case_expr}, id) AS `Unnamed: 2`",
        "string(NULL) AS value",
        f"IF(id < 3600, {edge_case_expr}, id) AS count",
        "IF(id < 2000, '', string(id)) AS text",
    )
    assert [tuple(row) for row in count_values(df).collect()] == [
        (0, "flag", 4000, 0, 2),
        (1, "id.1", 4000, 0, 2000),
        (2, "Unnamed: 2", 4000, 2, 3994),
        (3, "value", 4000, 4000, 0),
        (4, "count", 4000, 900, 402),
        (5, "text", 4000, 0, 2001),
    ]


def test_empty_table_returns_one_row_per_column(spark):
    counts_df = count_values(spark.range(0).selectExpr("id", "string(id) AS text"))
    assert [tuple(row) for row in counts_df.collect()] == [
        (0, "id", 0, 0, 0),
        (1, "text", 0, 0, 0),
    ]
    assert [data_type for _, data_type in counts_df.dtypes] == [
        "int",
        "string",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_parallelism_scales_with_cardinality(spark, monkeypatch):
    monkeypatch.setattr("playmill.operators.skew.KEYS_PER_TASK", 200, raising=False)
    num_tasks = spark.sparkContext.defaultParallelism + 20
    with measured(spark) as metrics:
        assert (
            count_values(spark.range(200 * num_tasks, numPartitions=2)).first()[
                "distinct_count"
            ]
            == 200 * num_tasks
        )
    assert max(metrics.tasks) >= num_tasks
