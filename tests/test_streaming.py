"""Test that streams match batch results regardless of micro-batch boundaries or replay of a written batch."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmill.plans import marts as batch_marts
from playmill.plans import per_game
from playmill.schemas import MART, REVIEWS, STAGING
from playmill.sources import files
from playmill.sources.dataset import Dataset
from playmill.sources.inputs import stream_files
from playmill.sources.json_lines import stream_lines
from playmill.streaming import ingest, marts, runner, sessions
from playmill.streaming.runs import with_key_ranges
from tests.comparing import assert_rows, collect_rows
from tests.datasets import to_arrow_table, generate_edge_case_reviews, create_df
from tests.measuring import measured

ROWS = generate_edge_case_reviews(random.Random(3), 500)
MICRO_BATCHES = [ROWS[:200], [], ROWS[200:]]


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a stream between writing and committing a batch, then restarts it."""

    def start_with_failure(warehouse, name, rows, store_batch, **options):
        def store_and_fail(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            raise InterruptedError

        return runner.start(warehouse, name, rows, store_and_fail, **options)

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            for module in (ingest, marts, sessions):
                patch.setattr(module, "start", start_with_failure)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, tmp_path, run_with_a_stop):
    """Return a helper that streams batches of reviews and yields the cumulative input rows after each batch."""

    def process_batches(start_query, batches=MICRO_BATCHES):
        for index, batch in enumerate(batches):
            pq.write_table(
                to_arrow_table(REVIEWS, batch), tmp_path / f"wave-{index}.parquet"
            )
            run_with_a_stop(
                lambda: start_query(runner.stream_reviews(spark, str(tmp_path)))
            )
            yield sum(batches[: index + 1], [])

    return process_batches


def test_each_csv_record_is_staged_or_quarantined_once(
    spark, warehouse, tmp_path, run_with_a_stop
):
    for batch_id in range(2):
        records = [
            ",".join(REVIEWS.names),
            "1,0,0,,true,1.5,1,7",
            f"1,0,0,,true,1.5,1,{batch_id}",
        ]
        records += ['1,"0\n0",0,,true,1,1,9']
        (tmp_path / f"wave-{batch_id}.csv").write_text("\n".join(records))
        file_stream = stream_files(spark, str(tmp_path))
        run_with_a_stop(partial(ingest.start_review_staging, warehouse, file_stream))
    table = warehouse.table(STAGING, "recommendations")
    assert_rows(table.read().select("review_id"), [(7,), (7,), (0,), (1,)])
    assert table.quarantine().count() == 2


def test_tag_staging_keeps_first_record_per_game(
    spark, warehouse, tmp_path, run_with_a_stop
):
    lines_by_file = {
        "z.json": [
            '{"app_id": 1, "tags": []}',
            "{",
            '{"app_id": 1, "tags": ["same batch"]}',
        ],
        "a.json": [
            '{"app_id": 1, "tags": ["later batch"]}',
            "",
            '{"app_id": 2, "tags": ["b", null]}',
        ],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
        run_with_a_stop(
            lambda: ingest.start_tag_list_staging(
                warehouse, stream_lines(spark, str(tmp_path))
            )
        )
    table = warehouse.table(STAGING, "metadata")
    assert_rows(table.read(), [(1, []), (2, ["b", None])])
    assert table.quarantine().count() == 2


def test_deduplicates_across_batches(warehouse, feed):
    for rows in feed(partial(ingest.start_review_dedupe, warehouse)):
        assert_rows(
            warehouse.table(STAGING, ingest.DISTINCT_REVIEWS).read(),
            {row for row in rows if None not in row},
        )


def test_large_batches_drop_duplicates_and_rows_with_nulls_but_keep_updates(
    warehouse, feed, no_broadcast
):
    def make_review(review_id, hours):
        return (1, 0, 0, datetime(2020, 1, 1), True, hours, 1, review_id)

    first_batch = [
        make_review(1, 0.0),
        make_review(2, 1.5),
        make_review(2, 1.5),
        make_review(None, 1.5),
    ]
    second_batch = [
        make_review(1, -0.0),
        *[make_review(2, 1.5)] * 50,
        make_review(2, 2.5),
        make_review(3, None),
        make_review(None, 1.5),
    ]
    list(
        feed(
            partial(ingest.start_review_dedupe, warehouse), [first_batch, second_batch]
        )
    )
    expected = [make_review(1, 0.0), make_review(2, 1.5), make_review(2, 2.5)]
    assert_rows(warehouse.table(STAGING, ingest.DISTINCT_REVIEWS).read(), expected)


def test_large_batch_is_scanned_once_for_comparison_with_history(
    spark, warehouse, tmp_path, no_broadcast
):
    num_rows = 2000
    for batch_id, keys in enumerate([range(10), range(10), range(num_rows)]):
        reviews = [(1, 0, 0, datetime(2020, 1, 1), True, 1.5, 1, key) for key in keys]
        pq.write_table(
            to_arrow_table(REVIEWS, reviews), tmp_path / f"wave-{batch_id}.parquet"
        )
        with measured(spark) as metrics:
            ingest.start_review_dedupe(
                warehouse, runner.stream_reviews(spark, str(tmp_path))
            ).awaitTermination()
    # Expect four scans: one to ingest the batch, one to compare it, and two to sort it into the history.
    assert sum(metrics.read) < 4.5 * num_rows
    assert sum(metrics.shuffled) < 3.5 * num_rows
    assert warehouse.table(STAGING, ingest.DISTINCT_REVIEWS).read().count() == num_rows


@pytest.mark.parametrize(
    ("keys", "skipped"),
    [
        ([*range(-600, 600), 5, None], [-5000, 5000]),
        ([3, *range(20_000, 21_000)], [10_000]),
        ([-(2**63), 2**63 - 1], [0]),
        ([None], [0]),
        ([], [0]),
    ],
)
def test_key_ranges_cover_every_key_and_skip_wide_gaps(spark, keys, skipped):
    _, range_filter = with_key_ranges(
        create_df(spark, "id long", [(key,) for key in keys]), "id"
    )
    history_df = create_df(spark, "id long", [(key,) for key in keys + skipped])
    assert_rows(
        history_df.filter(range_filter), [(key,) for key in keys if key is not None]
    )


@pytest.mark.parametrize(
    ("name", "start", "build", "summarise"),
    [
        (
            batch_marts.HOURS_MART,
            marts.start_hours_mart,
            batch_marts.hours_mart,
            per_game.playtime_per_game,
        ),
        (
            batch_marts.PRICE_MART,
            marts.start_price_mart,
            batch_marts.price_mart,
            per_game.review_counts_per_game,
        ),
        (
            batch_marts.TAGS_MART,
            marts.start_tags_mart,
            batch_marts.tags_mart,
            per_game.whole_hour_playtime_per_game,
        ),
    ],
)
def test_streaming_mart_matches_batch_result_after_each_batch(
    spark, warehouse, awkward_data, feed, name, start, build, summarise
):
    dataset = Dataset(spark, awkward_data)
    static_df = (
        dataset.metadata
        if name == batch_marts.TAGS_MART
        else per_game.exclude_add_ons(dataset.games)
    )
    for rows in feed(partial(start, warehouse, static_df)):
        assert_rows(
            warehouse.table(MART, name).read(),
            collect_rows(build(static_df, summarise(create_df(spark, REVIEWS, rows)))),
        )


def test_late_reviews_update_weekly_aggregates(warehouse, feed):
    for rows in feed(
        partial(marts.start_weekly_reviews, warehouse), [[], *MICRO_BATCHES]
    ):
        reviews_by_game_week = defaultdict(list)
        for app_id, _, _, event_time, is_recommended, hours, _, _ in rows:
            if app_id is not None and event_time is not None:
                reviews_by_game_week[
                    app_id, event_time.date() - timedelta(event_time.weekday())
                ].append((is_recommended, hours))
        expected = []
        for game_week, reviews in reviews_by_game_week.items():
            non_null_hours = [hours for _, hours in reviews if hours is not None]
            positive_count = sum(bool(is_recommended) for is_recommended, _ in reviews)
            expected.append(
                (
                    *game_week,
                    len(reviews),
                    positive_count,
                    fmean(non_null_hours) if non_null_hours else None,
                )
            )
        assert_rows(marts.weekly_reviews(warehouse), expected)


def reference_sessions(rows):
    expected = []
    events = [
        (row[6], row[3], row[4] is False)
        for row in rows
        if None not in (row[6], row[3])
    ]
    for user_id, event_time, is_negative in sorted(events):
        if (
            not expected
            or expected[-1][0] != user_id
            or event_time - expected[-1][2] > timedelta(hours=24)
        ):
            expected.append([user_id, event_time, event_time, 0, 0])
        expected[-1][2:] = (
            event_time,
            expected[-1][3] + 1,
            expected[-1][4] + is_negative,
        )
    return expected


def test_sessions_match_brute_force(warehouse, feed):
    for rows in feed(partial(sessions.start_sessions, warehouse)):
        assert_rows(
            sessions.get_review_bursts(warehouse, min_reviews=1),
            reference_sessions(rows),
        )


def test_late_review_merges_sessions_across_year_boundary(warehouse, feed):
    start_time = datetime(2022, 12, 30, 12)
    event_times = [start_time + timedelta(hours=24 * day) for day in range(3)] + [
        start_time + timedelta(hours=72, microseconds=1)
    ]
    first, late, third, after_gap = (
        {"user_id": 1, "date": event_time} for event_time in event_times
    )
    batches = feed(
        partial(sessions.start_sessions, warehouse), [[first, third, after_gap], [late]]
    )
    for _, expected in zip(
        batches, [[], [(1, start_time, event_times[2], 3, 0)]], strict=True
    ):
        assert_rows(sessions.get_review_bursts(warehouse), expected)
    assert sessions.review_sessions(warehouse).count() == 2


@pytest.mark.parametrize(
    ("start", "needs_catalog"),
    [
        (marts.start_hours_mart, True),
        (marts.start_price_mart, True),
        (marts.start_tags_mart, True),
        (marts.start_weekly_reviews, False),
        (ingest.start_review_dedupe, False),
        (sessions.start_sessions, False),
    ],
)
def test_small_batch_has_bounded_io_with_large_history(
    spark, warehouse, tmp_path, start, needs_catalog
):
    num_rows = 400_000
    catalog_exprs = [
        "id AS app_id",
        "'A' AS title",
        "id % 9 AS positive_ratio",
        "double(id % 9) AS price_final",
    ]
    static_dfs = (
        [
            spark.range(num_rows).selectExpr(
                *catalog_exprs, "array(string(id % 9)) AS tags"
            )
        ]
        if needs_catalog
        else []
    )

    def process_batch(ids_df):
        timestamp_expr = "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2020-01-01')"
        reviews_df = ids_df.selectExpr(
            "id", "0", "0", timestamp_expr, "true", "1.5D", "id", "id"
        ).toDF(*REVIEWS.names)
        reviews_df.write.mode("append").parquet(str(tmp_path))
        with measured(spark) as metrics:
            start(
                warehouse, *static_dfs, runner.stream_reviews(spark, str(tmp_path))
            ).awaitTermination()
        return metrics

    process_batch(spark.range(1))
    process_batch(spark.range(num_rows))
    metrics = process_batch(spark.range(0, num_rows, num_rows // 10))
    assert sum(metrics.read) < num_rows / 10 and metrics.written < 100


def test_sessionization_parallelism_scales_with_session_count(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sessions, "SPANS_PER_TASK", 100, raising=False)
    num_tasks = spark.sparkContext.defaultParallelism + 20
    event_time = datetime(2020, 1, 1)
    user_ids = range(100 * num_tasks)
    pq.write_table(
        to_arrow_table(
            REVIEWS, [{"user_id": user_id, "date": event_time} for user_id in user_ids]
        ),
        tmp_path / "a.parquet",
    )
    with measured(spark) as write_metrics:
        sessions.start_sessions(
            warehouse, runner.stream_reviews(spark, str(tmp_path))
        ).awaitTermination()
    with measured(spark) as read_metrics:
        assert_rows(
            sessions.review_sessions(warehouse),
            [(user_id, event_time, event_time, 1, 0) for user_id in user_ids],
        )
    assert (
        max(write_metrics.tasks) >= num_tasks and max(read_metrics.tasks) >= num_tasks
    )


def test_batches_clean_up_scratch_folders(spark, warehouse, feed):
    list_scratch_folders = partial(
        files.matching, spark, f"{warehouse.root.rpartition('/')[0]}/*"
    )
    initial_folders = list_scratch_folders()
    for _ in feed(partial(marts.start_weekly_reviews, warehouse), MICRO_BATCHES[:1]):
        assert list_scratch_folders() == initial_folders


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    review_stream = runner.stream_reviews(spark, str(tmp_path), maxFilesPerTrigger="1")
    query = ingest.start_review_dedupe(
        warehouse, review_stream, every="100 milliseconds"
    )
    try:
        create_df(spark, REVIEWS, ROWS).repartition(3).write.mode("append").parquet(
            str(tmp_path)
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        warehouse.table(STAGING, ingest.DISTINCT_REVIEWS).read(),
        {row for row in ROWS if None not in row},
    )
