"""End-to-end CLI tests, from ingesting a delivery to running reports and exports."""

from __future__ import annotations

import pytest

from playmill.cli import main
from playmill.plans.incremental import review_store
from playmill.plans.marts import HOURS_MART, PRICE_MART, TAGS_MART
from playmill.plans.staging import load_games
from playmill.schemas import CORE, MART, REVIEWS, STAGING
from playmill.sources.jdbc import Database, read_query
from tests import deliveries
from tests.comparing import assert_rows, fetch_sql_rows


@pytest.fixture
def run(spark, warehouse):
    def run_command(*args):
        return main(
            [*map(str, args), "--warehouse", warehouse.root, "--name", warehouse.name],
            spark,
        )

    return run_command


@pytest.fixture
def more_reviews(tmp_path):
    (tmp_path / "inbox").mkdir()
    path = tmp_path / "inbox" / "reviews.csv"
    path.write_text(
        ",".join(REVIEWS.names)
        + "\n50,0,0,2022-02-01,true,2,1,1\n50,0,0,2022-02-02,true,4,1,1\n"
    )
    return path


def test_refreshed_warehouse_supports_sql_reports_and_exports(
    spark, warehouse, run, delivery, tmp_path, capsys
):
    assert run("refresh", "--input", delivery) == 0
    assert "staging.recommendations" in capsys.readouterr().out
    assert (
        run(
            "sql",
            f"SELECT spearman_corr FROM {warehouse.name}_mart.rating_hours_correlation",
        )
        == 0
    )
    assert "0.875" in capsys.readouterr().out

    report_args = [
        "report",
        "hours_by_rating",
        "--data",
        warehouse.root,
        "--output",
        str(tmp_path / "report"),
    ]
    assert main(report_args, spark) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "report")), deliveries.HOURS_MART)

    assert run("export", "--table", "core.users", "--csv", tmp_path / "export") == 0
    assert spark.read.text(str(tmp_path / "export")).count() == 3
    assert (
        run("export", "--table", f"mart.{HOURS_MART}", "--database-table", "hours_mart")
        == 0
    )
    assert_rows(
        read_query(spark, Database.from_settings(spark), "SELECT * FROM hours_mart"),
        deliveries.HOURS_MART,
    )


def test_merged_reviews_propagate_to_all_marts_and_survive_rebuild(
    warehouse, run, delivery, more_reviews
):
    run("refresh", "--input", delivery)
    for _ in range(2):
        assert (
            run("merge-reviews", "--input", more_reviews, "--delivery-id", "february")
            == 0
        )
    assert_rows(
        review_store(warehouse)
        .read()
        .filter("review_id = 1")
        .select("app_id", "hours"),
        [(50, 4.0)],
    )
    assert run("rebuild") == 0
    assert_rows(
        warehouse.table(MART, HOURS_MART).read().filter("positive_ratio IN (30, 90)"),
        [(30, 4.0), (90, 3.0)],
    )
    assert_rows(
        warehouse.table(MART, PRICE_MART).read().filter("price_category = 'e'"),
        [("e", 1, 1, 1)],
    )
    assert_rows(
        warehouse.table(MART, TAGS_MART).read().filter("tag = 'Puzzle'"),
        [("Puzzle", 1, 4.0)],
    )


def test_merge_is_idempotent_and_rejects_incomplete_delivery(warehouse, run, delivery):
    run("refresh", "--input", delivery)
    deliveries.append_line(
        delivery / "games.csv",
        "70,Late,2020-07-01,true,false,false,Mixed,55,10,3.5,300.0,0.0,true",
    )
    deliveries.append_line(
        delivery / "recommendations.csv", "70,0,0,2022-02-01,false,7,1,9"
    )
    deliveries.append_line(delivery / "users.csv", "3,5,5\n4,many,0")
    deliveries.append_line(
        delivery / "games_metadata.json", '{"app_id": 70, "tags": ["Puzzle"]}'
    )
    for _ in range(2):
        assert run("merge", "--input", delivery, "--delivery-id", "february") == 0
    assert_rows(
        warehouse.table(MART, HOURS_MART).read(),
        [*deliveries.HOURS_MART[1:], (55, 7.0)],
    )
    assert_rows(
        warehouse.table(MART, PRICE_MART).read(),
        [*deliveries.PRICE_MART, ("c", 1, 1, 0)],
    )
    assert_rows(
        warehouse.table(MART, TAGS_MART).read(),
        [*deliveries.TAGS_MART[:2], ("Puzzle", 2, 7.0)],
    )
    assert_rows(
        warehouse.table(CORE, "users").read(), [(1, 12, 3), (2, 7, 3), (3, 5, 5)]
    )
    assert warehouse.table(STAGING, "user_deliveries").quarantine().count() == 1
    (delivery / "users.csv").write_text("")
    assert run("merge", "--input", delivery, "--delivery-id", "march") == 1
    assert not warehouse.table(STAGING, "game_deliveries").has_load("march")


def test_hours_mart_updates_are_idempotent_and_survive_rebuild(
    warehouse, run, delivery, more_reviews
):
    run("refresh", "--input", delivery)
    update_args = ("update-hours", "--input", more_reviews, "--delivery-id", "february")
    for command in (update_args, update_args, ["rebuild"], update_args):
        assert run(*command) == 0
        assert_rows(
            warehouse.table(MART, HOURS_MART)
            .read()
            .filter("positive_ratio IN (30, 90)"),
            [(30, 3.0), (90, 2.5)],
        )
    assert review_store(warehouse).read().count() == 10

    deliveries.append_line(
        delivery / "recommendations.csv", "50,0,0,2022-01-09,true,9,1,9"
    )
    run("refresh", "--input", delivery)
    run("update-hours", "--input", more_reviews, "--delivery-id", "february")
    assert_rows(
        warehouse.table(MART, HOURS_MART).read().filter("positive_ratio = 30"),
        [(30, 5.0)],
    )


def test_check_validates_delivery_without_loading(warehouse, run, delivery, capsys):
    load_games(warehouse, str(delivery / "games.csv"))
    deliveries.append_line(
        delivery / "games.csv",
        "10,Alpha,2020-01-01,true,true,true,Mixed,55,1,5,5,0,true",
    )
    deliveries.append_line(delivery / "users.csv", "4,1,204,3")
    assert run("check", "--input", delivery) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|raw_recommendations|date|8|0|1|8|10|" in output
    assert "|raw_users|wrongnumberoffields|1|" in output
    assert "|raw_users|4|0|0|1|3|" in output
    assert "|changed|1|" in output
    assert not warehouse.table(STAGING, "users").exists()


def test_single_files_and_streams_load_without_refresh(
    warehouse, run, delivery, more_reviews
):
    assert (
        run("load-csv", "--input", delivery / "users.csv", "--table", "accounts") == 0
    )
    assert (
        run(
            "load-json",
            "--input",
            delivery / "games_metadata.json",
            "--table",
            "records",
        )
        == 0
    )
    assert (
        run(
            "add-tags",
            "--input",
            delivery / "games_metadata.json",
            "--delivery-id",
            "first",
        )
        == 0
    )
    assert run("stream", "stage-reviews", "--input", more_reviews.parent) == 0
    tables = ("accounts", "records", "metadata", "recommendations")
    assert [warehouse.table(STAGING, name).read().count() for name in tables] == [
        3,
        10,
        7,
        2,
    ]


def test_rebuild_creates_marts_from_individually_staged_tables(
    warehouse, run, delivery, more_reviews, capsys
):
    files = {
        "games": "games.csv",
        "users-inferred": "users.csv",
        "reviews-of-games": "recommendations.csv",
    }
    for loader, file in files.items():
        assert run("stage", loader, "--input", delivery / file) == 0
    assert run("rebuild") == 1
    assert not warehouse.table(CORE, "games").exists()
    assert run("stage", "tags", "--input", delivery / "games_metadata.json") == 0
    assert run("stream", "stage-reviews", "--input", more_reviews.parent) == 0
    assert run("rebuild") == 0
    assert_rows(
        warehouse.table(MART, HOURS_MART).read(),
        (dict(deliveries.HOURS_MART) | {30: 3.0}).items(),
    )

    assert run("check", "--input", delivery) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in output
        for row in (
            "|new|NULL|2|0|",
            "|unchanged|NULL|5|5|",
            "|edited|app_id,date,hours|1|3|",
        )
    )


def test_stage_supports_date_format_and_fail_on_reject(
    warehouse, run, more_reviews, caplog
):
    stage_args = (
        "stage",
        "reviews",
        "--input",
        more_reviews,
        "--date-format",
        "yyyy-dd-MM",
        "--fail-on-reject",
    )
    assert run(*stage_args) == 0
    deliveries.append_line(more_reviews, "50,many,0,2022-02-02,true,4,1,1")
    assert run(*stage_args) == 1
    assert "Record 3 of" in caplog.text
    assert_rows(review_store(warehouse).read().selectExpr("month(date)"), [(1,), (2,)])


def test_sql_can_query_streaming_output(spark, run, small_data, tmp_path, capsys):
    reviews_df = spark.read.parquet(f"{small_data}/recommendations.parquet")
    reviews_df.write.parquet(str(tmp_path / "inbox"))
    assert run("stream", "weekly-reviews", "--input", tmp_path / "inbox") == 0
    assert run("sql", "SELECT sum(review_count) FROM weekly_game_reviews") == 0
    assert (
        f"|{reviews_df.dropna(subset=['app_id', 'date']).count()} "
        in capsys.readouterr().out
    )


def test_model_holds_out_reviews_from_training_cutoff_onward(
    spark, small_data, tmp_path
):
    scores_path = str(tmp_path / "scores")
    report_args = [
        "report",
        "predict_recommendation",
        "--data",
        small_data,
        "--output",
        scores_path,
    ]
    assert main([*report_args, "--learn-before", "2022-01-01"], spark) == 0
    holdout_sql = "SELECT review_id FROM recommendations WHERE date >= '2022-01-01' AND is_recommended IS NOT NULL"
    assert_rows(
        spark.read.parquet(scores_path).select("review_id"),
        fetch_sql_rows(holdout_sql, small_data),
    )


def test_expected_failures_log_error_and_return_nonzero_exit_code(
    run, tmp_path, caplog
):
    assert run("refresh", "--input", tmp_path / "nowhere") == 1
    assert run("sql", "SELECT 1") == 1
    assert "Input not found" in caplog.text and "has not been built" in caplog.text
