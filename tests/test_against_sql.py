"""Test every exact query against its DuckDB reference SQL on realistic, edge-case and empty datasets."""

from __future__ import annotations

from functools import partial

import pytest

from playmill.models import duckdb_sql as models_sql
from playmill.models import queries as models
from playmill.plans import duckdb_sql as jobs_sql
from playmill.plans import queries as jobs
from playmill.quality import duckdb_sql as quality_sql
from playmill.quality import queries as quality
from playmill.reports import duckdb_sql as reports_sql
from playmill.reports import queries as reports
from playmill.session import run_concurrently
from playmill.sources import duckdb_sql as exports_sql
from playmill.sources import queries as exports
from playmill.steps import duckdb_sql as steps_sql
from playmill.steps import rows, summaries, values, writes
from tests.comparing import assert_matches_sql

EXPECTED = {
    jobs.hours_by_rating: jobs_sql.HOURS_BY_RATING,
    jobs.price_review_summary: jobs_sql.PRICE_REVIEW_SUMMARY,
    jobs.tags_summary: jobs_sql.TAGS_SUMMARY,
    jobs.rating_hours_correlation: jobs_sql.RATING_HOURS_CORRELATION,
    jobs.core_games: jobs_sql.CORE_GAMES,
    jobs.core_reviews: jobs_sql.CORE_REVIEWS,
    jobs.core_users: jobs_sql.CORE_USERS,
    jobs.core_metadata: jobs_sql.CORE_METADATA,
    jobs.avg_hours_view: jobs_sql.GAME_PLAYTIME,
    jobs.review_facts: jobs_sql.REVIEW_FACTS,
    jobs.insert_ignore_conflicts: jobs_sql.METADATA_WITH_NEW_GAMES,
    jobs.upsert_reviews: jobs_sql.MERGED_REVIEWS,
    jobs.append_reviews_by_month: jobs_sql.MONTHLY_COUNTS_AFTER_APPEND,
    jobs.hours_by_rating_incremental: jobs_sql.HOURS_BY_RATING_AFTER_DELIVERY,
    exports.csv_export: exports_sql.EXPORTED_REVIEWS,
    quality.clean_games: quality_sql.CLEAN_GAMES,
    quality.clean_reviews: quality_sql.CLEAN_REVIEWS,
    quality.clean_users: quality_sql.CLEAN_USERS,
    quality.cleaning_losses: quality_sql.CLEANING_LOSSES,
    quality.delivery_profile: quality_sql.DELIVERY_PROFILE,
    quality.game_price_changes: quality_sql.GAME_PRICE_CHANGES,
    quality.key_integrity_audit: quality_sql.KEY_INTEGRITY_AUDIT,
    quality.user_review_reconciliation: quality_sql.USER_REVIEW_RECONCILIATION,
    quality.rejection_reasons: quality_sql.REJECTION_REASONS,
    quality.unbanded_prices: quality_sql.UNBANDED_PRICES,
    quality.tag_spelling_variants: quality_sql.TAG_SPELLING_VARIANTS,
    quality.cleaning_effect_on_hours: quality_sql.CLEANING_EFFECT_ON_HOURS,
    quality.review_changes: quality_sql.REVIEW_CHANGES,
    reports.game_scorecard: reports_sql.GAME_SCORECARD,
    reports.top_helpful_reviews: reports_sql.TOP_HELPFUL_REVIEWS,
    reports.rolling_game_approval: reports_sql.ROLLING_GAME_APPROVAL,
    reports.negative_review_bursts: reports_sql.NEGATIVE_REVIEW_BURSTS,
    reports.reviews_by_game_age: reports_sql.REVIEWS_BY_GAME_AGE,
    reports.price_band_approval: reports_sql.PRICE_BAND_APPROVAL,
    reports.latest_review_per_user_game: reports_sql.LATEST_REVIEW_PER_USER_GAME,
    reports.library_size_segments: reports_sql.LIBRARY_SIZE_SEGMENTS,
    reports.reviewer_cohort_retention: reports_sql.REVIEWER_COHORT_RETENTION,
    reports.top_games_per_tag: reports_sql.TOP_GAMES_PER_TAG,
    reports.price_tag_cube: reports_sql.PRICE_TAG_CUBE,
    reports.tag_monthly_trend: reports_sql.TAG_MONTHLY_TREND,
    reports.tag_cooccurrence: reports_sql.TAG_COOCCURRENCE,
    reports.average_rank: reports_sql.AVERAGE_RANK,
    reports.hours_percentiles_per_game: reports_sql.HOURS_PERCENTILES_PER_GAME,
    reports.approval_by_playtime_decile: reports_sql.APPROVAL_BY_PLAYTIME_DECILE,
    reports.spearman_correlation: reports_sql.SPEARMAN_CORRELATION,
    reports.game_level_correlation: reports_sql.GAME_LEVEL_CORRELATION,
    reports.tag_rating_hours_correlation: reports_sql.TAG_RATING_HOURS_CORRELATION,
    models.co_recommended_games: models_sql.CO_RECOMMENDED_GAMES,
    models.review_graph_components: models_sql.GAME_COMPONENTS,
    models.frequent_tag_sets: models_sql.FREQUENT_TAG_SETS,
    models.game_families: models_sql.GAME_FAMILIES,
    models.similar_games_by_tags: models_sql.SIMILAR_GAMES,
    writes.appended_reviews: steps_sql.APPENDED_REVIEWS,
    writes.replaced_users: jobs_sql.ACCEPTED_USERS,
    writes.stored_game_playtime: steps_sql.WHOLE_HOUR_PLAYTIME,
    writes.inserted_games: steps_sql.INSERTED_GAMES,
    writes.published_hours_view: jobs_sql.GAME_PLAYTIME,
    writes.review_load_report: steps_sql.REVIEW_LOAD_REPORT,
    rows.extracted_tag_lists: steps_sql.EXTRACTED_TAG_LISTS,
    rows.core_game_columns: steps_sql.CORE_GAME_COLUMNS,
    rows.retained_games: jobs_sql.RETAINED_GAMES,
    rows.complete_reviews: steps_sql.COMPLETE_REVIEWS,
    rows.tagged_games: jobs_sql.CORE_METADATA,
    rows.lines_with_both_keys: steps_sql.LINES_WITH_BOTH_KEYS,
    rows.reviews_of_retained_games: steps_sql.REVIEWS_OF_RETAINED_GAMES,
    rows.distinct_reviews: steps_sql.DISTINCT_REVIEWS,
    rows.retained_ids: steps_sql.RETAINED_IDS,
    rows.winning_tag_lists: jobs_sql.FIRST_TAG_LISTS,
    rows.cleaned_catalog: steps_sql.CLEANED_CATALOG,
    summaries.retained_game_playtime: steps_sql.RETAINED_GAME_PLAYTIME,
    summaries.reviewed_listings: steps_sql.REVIEWED_LISTINGS,
    summaries.listing_weights: steps_sql.LISTING_WEIGHTS,
    summaries.game_tags: steps_sql.GAME_TAGS,
    summaries.game_playtime: jobs_sql.GAME_PLAYTIME,
    summaries.playtime_per_rating: jobs_sql.HOURS_BY_RATING,
    summaries.playtime_per_tag: steps_sql.PLAYTIME_PER_TAG,
    summaries.reviews_per_game: steps_sql.REVIEWS_PER_GAME,
    summaries.games_per_tag: steps_sql.GAMES_PER_TAG,
    summaries.positive_reviews_per_game: steps_sql.POSITIVE_REVIEWS_PER_GAME,
    summaries.games_per_band: steps_sql.GAMES_PER_BAND,
    summaries.reviews_per_band: steps_sql.REVIEWS_PER_BAND,
    summaries.ordered_bands: jobs_sql.PRICE_REVIEW_SUMMARY,
    summaries.hours_mart_preview: steps_sql.HOURS_MART_PREVIEW,
    summaries.zero_filled_playtime: steps_sql.ZERO_FILLED_PLAYTIME,
    values.price_bands: steps_sql.PRICE_BANDS,
    values.delivered_numbers: steps_sql.PARSED_NUMBERS,
    values.delivered_dates: steps_sql.PARSED_DATES,
    values.delivered_verdicts: steps_sql.PARSED_RECOMMENDED_FLAGS,
    values.strictly_typed_users: steps_sql.STRICTLY_TYPED_USERS,
    values.review_dates_as_text: steps_sql.REVIEW_DATES_AS_TEXT,
    values.release_days: steps_sql.RELEASE_DATES,
    values.whole_hours: steps_sql.WHOLE_HOURS,
    values.exact_prices: steps_sql.EXACT_PRICES,
    values.bounded_titles: steps_sql.LENGTH_VALIDATED_TITLES,
    values.verdicts_spelled_true: steps_sql.LITERAL_TRUE_FLAGS,
    values.delivered_game_ids: steps_sql.PARSED_GAME_IDS,
    values.delivered_tags: steps_sql.PARSED_TAGS,
}

# These queries overwrite a database table with a fixed name, so they can't run on multiple datasets concurrently.
JDBC_QUERIES = {
    exports.typed_bulk_load: exports_sql.REVIEWS_TRUNCATED_TO_SECONDS,
    exports.sql_query_scan: exports_sql.REPORTED_REVIEW_COUNTS,
}

QUERIES_WITH_LOOKUPS = (
    jobs.review_facts,
    jobs.upsert_reviews,
    jobs.append_reviews_by_month,
    jobs.insert_ignore_conflicts,
    rows.reviews_of_retained_games,
    quality.review_changes,
    reports.average_rank,
    reports.spearman_correlation,
    reports.tag_rating_hours_correlation,
    models.co_recommended_games,
    models.review_graph_components,
    models.similar_games_by_tags,
)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(
    spark, query, medium_data, awkward_data, empty_data
):
    def compare(path):
        assert_matches_sql(query(spark, path), EXPECTED[query], path)

    run_concurrently(
        spark,
        {
            path: partial(compare, path)
            for path in (medium_data, awkward_data, empty_data)
        },
    )


@pytest.mark.parametrize("query", JDBC_QUERIES)
def test_jdbc_query_matches_reference_sql(spark, query, any_data):
    assert_matches_sql(query(spark, any_data), JDBC_QUERIES[query], any_data)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, query, awkward_data, no_broadcast
):
    assert_matches_sql(query(spark, awkward_data), EXPECTED[query], awkward_data)


@pytest.mark.parametrize(
    "query",
    [jobs.core_games, jobs.core_reviews, quality.clean_games, rows.extracted_tag_lists],
)
def test_query_matches_reference_sql_without_ansi_mode(
    spark, query, awkward_data, configure
):
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(query(spark, awkward_data), EXPECTED[query], awkward_data)


@pytest.mark.parametrize(
    ("query", "reason"),
    [
        (values.release_days, "not a valid date"),
        (values.bounded_titles, "not a valid varchar"),
        (rows.extracted_tag_lists, "not a JSON object|not a 64-bit integer"),
    ],
)
def test_fail_on_reject_raises_on_invalid_value(spark, awkward_data, query, reason):
    with pytest.raises(Exception, match=reason):
        query(spark, awkward_data, fail_on_reject=True).collect()
