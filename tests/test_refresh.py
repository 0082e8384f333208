"""Test the full refresh, including its options, retries and restart behaviour."""

from __future__ import annotations

import logging
from pathlib import Path
from urllib.parse import urlparse

import pytest

from playmill.errors import EmptyInputError, RejectedRecordError
from playmill.plans import marts
from playmill.plans.refresh import RefreshOptions, mart_overview, refresh, table_sizes
from playmill.schemas import CORE, MART, STAGING
from playmill.sources import files
from playmill.sources.tables import LoadReport
from playmill.sources.warehouse import Warehouse
from tests import deliveries
from tests.comparing import assert_rows, collect_rows

STAGING_STEPS = {
    "staging.games",
    "staging.recommendations",
    "staging.users",
    "staging.metadata",
}


class StepFailureInjector(list):
    """Record each attempted step and fail the first ``times`` attempts of the ``failing`` step."""

    def __init__(self, failing=None, times=2):
        self.failing, self.times = failing, times

    def __call__(self, step):
        self.append(step)
        if step == self.failing and self.count(step) <= self.times:
            raise InterruptedError(step)


def assert_expected_marts(warehouse):
    assert_rows(warehouse.table(MART, marts.HOURS_MART).read(), deliveries.HOURS_MART)
    assert_rows(warehouse.table(MART, marts.TAGS_MART).read(), deliveries.TAGS_MART)
    assert_rows(warehouse.table(MART, marts.CORRELATION).read(), deliveries.CORRELATION)
    assert (
        collect_rows(
            marts.sort_by_price_band(warehouse.table(MART, marts.PRICE_MART).read())
        )
        == deliveries.PRICE_MART
    )


def test_refresh_is_idempotent_and_builds_expected_marts(warehouse, delivery, caplog):
    caplog.set_level(logging.INFO, "playmill")
    for _ in range(2):
        steps = StepFailureInjector()
        reports = refresh(warehouse, str(delivery), before_step=steps)
        assert [step.partition(".")[0] for step in steps] == [STAGING] * 4 + [
            CORE
        ] * 4 + [MART] * 4
        assert steps[-1] == f"mart.{marts.CORRELATION}"
        assert reports["staging.games"] == LoadReport(8, 2, 0, 6)
        assert reports["staging.metadata"] == LoadReport(10, 2, 0, 7)
        assert_expected_marts(warehouse)
    core_hours_df = (
        warehouse.table(CORE, "recommendations")
        .read()
        .orderBy("review_id")
        .select("hours")
    )
    assert [hours for (hours,) in collect_rows(core_hours_df)] == [
        0,
        2,
        4,
        10,
        2,
        2,
        8,
        5,
    ]
    assert_rows(
        warehouse.table(CORE, "metadata").read().select("app_id"),
        [(10,), (20,), (50,), (60,)],
    )
    assert mart_overview(warehouse).count() == 5 + 3 + 3 + 1
    assert "coefficient: 0.875" in caplog.text


def test_refresh_applies_clean_and_filter_options(warehouse, delivery):
    refresh(warehouse, str(delivery), RefreshOptions(clean=True, filter_reviews=True))
    assert_rows(
        warehouse.table(STAGING, "recommendations").read().select("review_id"),
        [(1,), (2,), (3,), (4,), (6,)],
    )
    assert_rows(
        warehouse.table(MART, marts.HOURS_MART).read(),
        [(30, 0.0), (50, 1.5), (70, 10.25), (90, 2.5)],
    )
    expected_tags = [("Action", 3, 3.0), ("Indie", 2, 1.0), ("Puzzle", 1, None)]
    assert_rows(warehouse.table(MART, marts.TAGS_MART).read(), expected_tags)


def test_refresh_handles_duplicate_and_rejected_games(warehouse, delivery):
    deliveries.append_line(
        delivery / "games.csv", deliveries.FILES["games.csv"].splitlines()[1]
    )
    deliveries.append_line(
        delivery / "games.csv",
        f"99,{'x' * 256},2020-01-01,true,true,true,Mixed,55,1,5,5,0,true",
    )
    assert refresh(warehouse, str(delivery))["core.games"].rows_rejected == 1
    assert_rows(
        warehouse.table(MART, marts.PRICE_MART).read(),
        [("a", 1, 8, 4), *deliveries.PRICE_MART[1:]],
    )
    assert (55, 5.0) in collect_rows(warehouse.table(MART, marts.HOURS_MART).read())
    with pytest.raises(RejectedRecordError, match="title"):
        refresh(warehouse, str(delivery), RefreshOptions(fail_on_reject=True))
    assert warehouse.table(CORE, "games").read().count() == 7


def test_nothing_is_written_if_a_file_is_missing_or_empty(
    warehouse, delivery, tmp_path
):
    with pytest.raises(FileNotFoundError):
        refresh(warehouse, str(tmp_path))
    (delivery / "games_metadata.json").write_text("")
    with pytest.raises(EmptyInputError):
        refresh(warehouse, str(delivery))
    assert not any(Path(urlparse(warehouse.root).path).iterdir())


def test_step_is_retried_after_transient_failure(warehouse, delivery):
    steps = StepFailureInjector("staging.users", times=1)
    refresh(warehouse, str(delivery), before_step=steps)
    assert steps.count("staging.users") == 2
    assert_expected_marts(warehouse)


@pytest.mark.parametrize(
    "failing", ["core.recommendations", f"mart.{marts.CORRELATION}"]
)
def test_interrupted_refresh_resumes_from_failed_step(
    spark, warehouse, delivery, failing
):
    initial_steps = StepFailureInjector(failing)
    resumed_steps = StepFailureInjector()
    with pytest.raises(InterruptedError):
        refresh(warehouse, str(delivery), before_step=initial_steps)
    assert initial_steps.count(failing) == 2

    # Use a different warehouse name to simulate a new application with an empty catalog.
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.name}_restarted")
    assert len(refresh(restarted, str(delivery), before_step=resumed_steps)) == 12
    assert set(resumed_steps) & set(initial_steps) == {failing}
    assert_expected_marts(restarted)
    assert [size for _, _, size in collect_rows(table_sizes(restarted))] == [
        6,
        8,
        3,
        7,
        6,
        8,
        3,
        4,
        5,
        3,
        3,
    ]
    assert spark.table(f"{restarted.name}_views.{marts.HOURS_VIEW}").count() == 6


@pytest.mark.parametrize("change", ["input", "options", "journal"])
def test_interrupted_refresh_starts_over_if_journal_is_stale_or_corrupt(
    warehouse, delivery, change
):
    with pytest.raises(InterruptedError):
        refresh(
            warehouse, str(delivery), before_step=StepFailureInjector("staging.games")
        )
    if change == "input":
        deliveries.append_line(delivery / "users.csv", "4,1,1")
    if change == "journal":
        files.write_text(
            warehouse.spark,
            f"{warehouse.root}/refresh-journal.json",
            '{"identity": {"fi',
        )
    steps = StepFailureInjector("staging.games")
    with pytest.raises(InterruptedError):
        refresh(
            warehouse,
            str(delivery),
            RefreshOptions(clean=change == "options"),
            before_step=steps,
        )
    assert set(steps) == STAGING_STEPS
