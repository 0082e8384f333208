"""Tests that approximate results match the exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from playmill.plans.duckdb_sql import (
    GAME_PLAYTIME,
    RATING_HOURS_CORRELATION,
    RETAINED_GAMES,
)
from playmill.reports import estimates
from playmill.reports import queries as reports
from playmill.reports.duckdb_sql import DISTINCT_GAME_TAGS
from tests.comparing import fetch_sql_rows, collect_rows


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the approximate count in the last column to differ by 5% or by 2."""
    assert sorted(row[:-1] for row in estimated) == sorted(row[:-1] for row in exact)
    assert [row[-1] for row in sorted(estimated)] == pytest.approx(
        [row[-1] for row in sorted(exact)], rel=0.05, abs=2
    )


def test_reviewers_per_tag(spark, any_data):
    sql = f"""
    SELECT tag, count(*), count(DISTINCT user_id) FROM recommendations JOIN ({DISTINCT_GAME_TAGS}) USING (app_id)
    WHERE user_id IS NOT NULL GROUP BY tag
    """
    assert_close_counts(
        collect_rows(reports.approx_reviewers_per_tag(spark, any_data)),
        fetch_sql_rows(sql, any_data),
    )


def test_reviewer_rollup(spark, any_data):
    sql = " UNION ALL ".join(
        f"""
        SELECT '{level}', strftime(date, '{date_format}') AS period, count(*), count(DISTINCT user_id) FROM recommendations
        WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY period
        """
        for level, date_format in {"month": "%Y-%m", "year": "%Y", "all": "all"}.items()
    )
    assert_close_counts(
        collect_rows(reports.approx_reviewer_rollup(spark, any_data)),
        fetch_sql_rows(sql, any_data),
    )


def test_hours_quantiles(spark, any_data):
    sql = """
    SELECT ratio, list(hours) FROM recommendations
    JOIN (SELECT app_id, max(positive_ratio) AS ratio FROM games GROUP BY app_id) USING (app_id)
    WHERE ratio IS NOT NULL AND hours IS NOT NULL GROUP BY ratio
    """
    groups = {ratio: np.array(hours) for ratio, hours in fetch_sql_rows(sql, any_data)}
    estimated = collect_rows(reports.approx_hours_quantiles(spark, any_data))
    assert {ratio: count for ratio, count, *_ in estimated} == {
        ratio: len(hours) for ratio, hours in groups.items()
    }
    for ratio, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in groups[ratio]
            assert (groups[ratio] < value).sum() <= (probability + 0.005) * count + 1
            assert (groups[ratio] <= value).sum() >= (probability - 0.005) * count - 1


def test_most_reviewed_games(spark, any_data):
    sql = """
    SELECT year(date), app_id, count(*) AS reviews, sum(count(*)) OVER (PARTITION BY year(date)) AS total
    FROM recommendations WHERE app_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 QUALIFY reviews >= {} * total
    """
    actual = set(collect_rows(reports.approx_most_reviewed_games(spark, any_data)))
    assert (
        set(fetch_sql_rows(sql.format(0.002), any_data))
        <= actual
        <= set(fetch_sql_rows(sql.format(0.001), any_data))
    )


def assert_close_correlations(result_df, source_pdf):
    estimated = collect_rows(result_df)
    assert len(estimated) == 3
    for col_a, col_b, count, coefficient in estimated:
        complete_pairs = source_pdf[[col_a, col_b]].dropna().astype(float)
        assert count == len(complete_pairs)
        if complete_pairs.nunique().min() < 2:
            assert coefficient is None
        else:
            assert coefficient == pytest.approx(
                complete_pairs.rank().corr().iloc[0, 1], abs=0.02
            )


def test_rank_correlations(spark, any_data):
    reviews_pdf = pd.read_parquet(f"{any_data}/recommendations.parquet")
    assert_close_correlations(reports.approx_spearman(spark, any_data), reviews_pdf)


def test_rank_correlations_with_narrow_range_rare_values_and_few_complete_rows(spark):
    rng = np.random.default_rng(0)
    narrow = 1e9 + np.sort(rng.random(30_000))
    pdf = pd.DataFrame(
        {
            "narrow": narrow,
            "rare": (narrow > narrow[-20]) * rng.random(30_000),
            "sparse": None,
        }
    )
    pdf.loc[100:130, "sparse"] = -np.arange(31.0)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    assert_close_correlations(estimates.approx_rank_correlations(df, list(pdf)), pdf)


def test_bootstrap_interval_matches_independent_resampling(spark, medium_data):
    sql = f"""
    SELECT positive_ratio, coalesce(avg_hours, 0) FROM ({RETAINED_GAMES}) LEFT JOIN ({GAME_PLAYTIME}) USING (app_id)
    """
    ratios, hours = np.array(fetch_sql_rows(sql, medium_data), dtype=float).T
    levels, level_indices = np.unique(ratios, return_inverse=True)
    coefficients = []
    for weights in np.random.default_rng(0).poisson(1, (4000, len(hours))):
        counts = np.bincount(level_indices, weights)
        sums = np.bincount(level_indices, weights * hours)
        sampled = counts > 0
        rank_diffs = (
            pd.Series(levels[sampled]).rank()
            - pd.Series(sums[sampled] / counts[sampled]).round(6).rank()
        )
        coefficients.append(
            1 - 6 * (rank_diffs**2).sum() / (sampled.sum() ** 3 - sampled.sum())
        )

    ((coefficient, lower, upper),) = collect_rows(
        reports.correlation_bootstrap(spark, medium_data)
    )
    assert coefficient == pytest.approx(
        fetch_sql_rows(RATING_HOURS_CORRELATION, medium_data)[0][1]
    )
    assert np.quantile(coefficients, 0.005) <= lower <= np.quantile(coefficients, 0.07)
    assert np.quantile(coefficients, 0.93) <= upper <= np.quantile(coefficients, 0.995)


def test_bootstrap_does_not_depend_on_partitioning(
    spark, awkward_data, empty_data, configure
):
    baseline = collect_rows(reports.correlation_bootstrap(spark, awkward_data))
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_rows(reports.correlation_bootstrap(spark, awkward_data)) == baseline
    assert collect_rows(reports.correlation_bootstrap(spark, empty_data)) == [
        (None, None, None)
    ]
