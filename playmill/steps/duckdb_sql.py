"""What the single steps must return, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from playmill.functions.duckdb_sql import band, flag, number, is_parseable, text, time
from playmill.plans import duckdb_sql as jobs

PARSED_NUMBERS = f"""
SELECT line_no, {number("helpful")} AS helpful, {number("funny")} AS funny, {number("hours")} AS hours
FROM raw_recommendations
"""

PARSED_DATES = f"SELECT line_no, {time('date')} AS date FROM raw_recommendations"

PARSED_RECOMMENDED_FLAGS = f"SELECT line_no, {flag('is_recommended')} AS is_recommended FROM raw_recommendations"

LITERAL_TRUE_FLAGS = "SELECT line_no, is_recommended ILIKE 'true' AS is_recommended FROM raw_recommendations"

STRICTLY_TYPED_USERS = f"""
SELECT *, user_id IS NULL OR products IS NULL OR reviews IS NULL AS is_rejected FROM ({jobs.TYPED_USERS})
"""

REVIEW_DATES_AS_TEXT = (
    "SELECT review_id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date FROM recommendations"
)

WHOLE_HOURS = "SELECT review_id, TRY_CAST(round_even(hours, 0) AS INT) AS hours FROM recommendations"

_WITH_OUTCOME = "SELECT * EXCLUDE (reason), IF(reason IS NULL, 'loaded', 'rejected') AS outcome, reason FROM ({})"

RELEASE_DATES = _WITH_OUTCOME.format(f"""
SELECT app_id, {time("g.date_release")}::DATE AS date_release,
       IF({is_parseable("g.date_release", time("g.date_release"))}, NULL, 'date_release is not a valid date') AS reason
FROM games g
""")

EXACT_PRICES = "SELECT app_id, TRY_CAST(price_final::VARCHAR AS DECIMAL(38, 18)) AS price_final FROM games"

LENGTH_VALIDATED_TITLES = _WITH_OUTCOME.format("""
SELECT app_id, CASE WHEN length(g.title) <= 255 THEN g.title END AS title,
       CASE WHEN length(g.rating) <= 255 THEN g.rating END AS rating, steam_deck::VARCHAR AS steam_deck,
       CASE WHEN length(g.title) > 255 THEN 'title' WHEN length(g.rating) > 255 THEN 'rating' END
           || ' is not a valid varchar(255)' AS reason
FROM games g
""")

EXTRACTED_TAG_LISTS = f"""
WITH judged AS (
    SELECT line_no, app_id, tags,
           kind IS NULL OR tags IS NULL
               OR (kind = 'VARCHAR' AND NOT regexp_full_match(value ->> '$', ' *[+-]?[0-9]+ *')) AS is_skipped,
           CASE WHEN NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
                    THEN 'not a JSON object'
                WHEN NOT is_skipped AND app_id IS NULL THEN 'app_id is not a 64-bit integer' END AS reason
    FROM raw_metadata
    LEFT JOIN (SELECT * FROM ({jobs.JSON_MEMBERS}) WHERE name = 'app_id') USING (line_no)
    LEFT JOIN ({jobs.JSON_GAME_IDS}) USING (line_no) LEFT JOIN ({jobs.JSON_TAGS}) USING (line_no)
)
SELECT line_no, app_id, coalesce(tags, []) AS tags,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN is_skipped THEN 'filtered' ELSE 'loaded' END AS outcome, reason
FROM judged
"""

PRICE_BANDS = (
    f"SELECT app_id, price_final, {band('price_final')} AS price_category FROM games"
)

PARSED_GAME_IDS = f"SELECT line_no, app_id FROM raw_metadata LEFT JOIN ({jobs.JSON_GAME_IDS}) USING (line_no)"

PARSED_TAGS = f"""
SELECT line_no, coalesce(tags, []) AS tags FROM raw_metadata LEFT JOIN ({jobs.JSON_TAGS}) USING (line_no)
"""

CORE_GAME_COLUMNS = "SELECT * EXCLUDE (win, mac, linux, price_original, discount, steam_deck) FROM games"

RETAINED_IDS = (
    f"SELECT DISTINCT app_id FROM ({jobs.RETAINED_GAMES}) WHERE app_id IS NOT NULL"
)

REVIEWS_OF_RETAINED_GAMES = (
    f"SELECT * FROM recommendations WHERE app_id IN ({RETAINED_IDS})"
)

COMPLETE_REVIEWS = "SELECT * FROM recommendations WHERE COLUMNS(*) IS NOT NULL"

DISTINCT_REVIEWS = "SELECT DISTINCT * FROM recommendations"

CLEANED_CATALOG = f"""
SELECT * FROM (
    SELECT * REPLACE ({text("title")} AS title, {time("date_release")} AS date_release, {text("rating")} AS rating)
    FROM (SELECT DISTINCT * FROM games)
) WHERE COLUMNS(*) IS NOT NULL
"""

LINES_WITH_BOTH_KEYS = f"""
SELECT * FROM raw_metadata SEMI JOIN ({jobs.JSON_GAME_IDS}) USING (line_no) SEMI JOIN ({jobs.JSON_TAGS}) USING (line_no)
"""

RETAINED_GAME_PLAYTIME = (
    f"SELECT * FROM ({RETAINED_IDS}) LEFT JOIN ({jobs.GAME_PLAYTIME}) USING (app_id)"
)

ZERO_FILLED_PLAYTIME = f"""
SELECT app_id, positive_ratio, count(*) AS listings, coalesce(max(avg_hours), 0) AS hours
FROM ({jobs.RETAINED_GAMES}) LEFT JOIN ({jobs.GAME_PLAYTIME}) USING (app_id) GROUP BY app_id, positive_ratio
"""

HOURS_MART_PREVIEW = (
    f"SELECT * FROM ({jobs.HOURS_BY_RATING}) ORDER BY positive_ratio NULLS LAST LIMIT 5"
)

REVIEWS_PER_GAME = (
    "SELECT app_id, count(*) AS review_count FROM recommendations GROUP BY app_id"
)

POSITIVE_REVIEWS_PER_GAME = """
SELECT app_id, count(*) FILTER (is_recommended) AS positive_count FROM recommendations GROUP BY app_id
"""

LISTING_WEIGHTS = f"""
SELECT app_id, price_category, count(*) AS listing_pairs
FROM (SELECT app_id, {band("price_final")} AS price_category FROM ({jobs.RETAINED_GAMES}))
JOIN ({jobs.RETAINED_GAMES}) USING (app_id) GROUP BY app_id, price_category
"""

REVIEWED_LISTINGS = f"""
SELECT * FROM ({LISTING_WEIGHTS})
JOIN ({REVIEWS_PER_GAME}) USING (app_id) JOIN ({POSITIVE_REVIEWS_PER_GAME}) USING (app_id)
"""

GAMES_PER_BAND = f"SELECT price_category, game_count FROM ({jobs.PRICE_REVIEW_SUMMARY})"

REVIEWS_PER_BAND = f"SELECT * EXCLUDE (game_count) FROM ({jobs.PRICE_REVIEW_SUMMARY})"

GAME_TAGS = "SELECT app_id, unnest(tags) AS tag FROM games_metadata"

PLAYTIME_PER_TAG = f"""
SELECT tag, avg_hours FROM ({jobs.tags_mart("FROM games_metadata", "FROM recommendations", "hours")})
"""

GAMES_PER_TAG = f"SELECT tag, count(*) AS game_count FROM ({GAME_TAGS}) GROUP BY tag"

APPENDED_REVIEWS = f"SELECT * FROM recommendations UNION ALL {jobs.ACCEPTED_REVIEWS}"

WHOLE_HOUR_PLAYTIME = "SELECT app_id, avg(round_even(hours, 0)) AS avg_hours FROM recommendations GROUP BY app_id"

INSERTED_GAMES = jobs.core_games(jobs.RETAINED_GAMES)

REVIEW_LOAD_REPORT = f"""
SELECT 'recommendations' AS table_name, records AS rows_read, 0::BIGINT AS rows_filtered,
       records - loaded AS rows_rejected, loaded AS rows_loaded,
       0::BIGINT AS rows_ragged
FROM (SELECT (SELECT count(*) FROM raw_recommendations) AS records, count(*) AS loaded FROM ({jobs.ACCEPTED_REVIEWS}))
"""
