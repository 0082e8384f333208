"""What the warehouse's jobs must return, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from playmill.functions.duckdb_sql import (
    NOT_ADD_ON_FILTER,
    band,
    truncate_number,
    flag,
    number,
    is_parseable,
    time,
)

RETAINED_GAMES = f"SELECT * FROM games WHERE {NOT_ADD_ON_FILTER}"

GAME_PLAYTIME = (
    "SELECT app_id, avg(hours) AS avg_hours FROM recommendations GROUP BY app_id"
)

TYPED_USERS = f"""
SELECT line_no, {truncate_number("r.user_id", "BIGINT")} AS user_id, {truncate_number("r.products", "INT")} AS products,
       {truncate_number("r.reviews", "INT")} AS reviews
FROM raw_users r
"""

ACCEPTED_USERS = (
    f"SELECT * EXCLUDE (line_no) FROM ({TYPED_USERS}) WHERE COLUMNS(*) IS NOT NULL"
)

NUMBERED_REVIEWS = f"""
SELECT * FROM (
    SELECT line_no, {truncate_number("r.app_id", "BIGINT")} AS app_id, {truncate_number("r.helpful", "INT")} AS helpful,
           {truncate_number("r.funny", "INT")} AS funny, {time("r.date")} AS date, {flag("r.is_recommended")} AS is_recommended,
           {number("r.hours")} AS hours, {truncate_number("r.user_id", "BIGINT")} AS user_id,
           {truncate_number("r.review_id", "BIGINT")} AS review_id
    FROM raw_recommendations r WHERE {is_parseable("r.hours", number("r.hours"))}
) WHERE COLUMNS(['app_id', 'helpful', 'funny', 'user_id', 'review_id']) IS NOT NULL
"""

ACCEPTED_REVIEWS = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_REVIEWS})"

JSON_MEMBERS = """
SELECT line_no, member.key AS name, member.type AS kind, member.value
FROM raw_metadata,
     json_each(CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END) member
QUALIFY row_number() OVER (PARTITION BY line_no, member.key ORDER BY member.id DESC) = 1
"""

JSON_GAME_IDS = f"""
SELECT line_no, CASE
    WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {truncate_number("content", "BIGINT")}
    WHEN kind = 'BOOLEAN' THEN (content = 'true')::BIGINT
    WHEN kind = 'VARCHAR' AND regexp_full_match(content, ' *[+-]?[0-9]+ *') THEN TRY_CAST(content AS BIGINT)
    END AS app_id
FROM (SELECT *, value ->> '$' AS content FROM ({JSON_MEMBERS}) WHERE name = 'app_id')
"""

JSON_TAGS = f"""
SELECT line_no, CASE WHEN kind = 'ARRAY' THEN value ->> '$[*]' ELSE [] END AS tags
FROM ({JSON_MEMBERS}) WHERE name = 'tags'
"""

ACCEPTED_TAG_LISTS = f"SELECT * FROM ({JSON_GAME_IDS}) JOIN ({JSON_TAGS}) USING (line_no) WHERE app_id IS NOT NULL"

FIRST_TAG_LISTS = f"SELECT DISTINCT ON (app_id) app_id, tags FROM ({ACCEPTED_TAG_LISTS}) ORDER BY app_id, line_no"


def mean_rank(value: str, group: str = "1") -> str:
    """The rank of a value within its group, with ties sharing their mean position."""
    first = f"rank() OVER (PARTITION BY {group} ORDER BY {value} NULLS LAST)"
    return f"(CASE WHEN {value} IS NOT NULL THEN {first} + (count(*) OVER (PARTITION BY {group}, {value}) - 1) / 2 END)"


def hours_mart(games: str, reviews: str) -> str:
    return f"""
    SELECT positive_ratio, avg(coalesce(playtime, 0)) AS avg_hours
    FROM ({games}) LEFT JOIN (SELECT app_id, avg(hours) AS playtime FROM ({reviews}) GROUP BY app_id) USING (app_id)
    GROUP BY positive_ratio
    """


def price_mart(games: str, reviews: str) -> str:
    return f"""
    SELECT price_category, count(DISTINCT app_id) AS game_count, sum(listings)::BIGINT AS total_reviews_count,
           coalesce(sum(listings) FILTER (is_recommended::VARCHAR = 'true'), 0)::BIGINT AS positive_reviews_count
    FROM (
        SELECT app_id, {band("price_final::DOUBLE")} AS price_category, count(*) OVER (PARTITION BY app_id) AS listings
        FROM ({games})
    ) JOIN ({reviews}) USING (app_id)
    GROUP BY price_category ORDER BY price_category NULLS LAST
    """


def tags_mart(
    metadata: str, reviews: str, hours: str = "round_even(hours::DOUBLE, 0)"
) -> str:
    return f"""
    SELECT tag, count(*) AS game_count, avg(playtime) AS avg_hours
    FROM (SELECT app_id, unnest(tags) AS tag FROM ({metadata}))
    LEFT JOIN (SELECT app_id, avg({hours}) AS playtime FROM ({reviews}) GROUP BY app_id) USING (app_id)
    GROUP BY tag
    """


def rating_correlation(mart: str) -> str:
    return f"""
    SELECT count(*) AS n, 1 - 6 * coalesce(sum(d * d), 0) / nullif(pow(count(*), 3) - count(*), 0) AS spearman_corr
    FROM (SELECT {mean_rank("positive_ratio")} - {mean_rank("round(avg_hours, 6)")} AS d FROM ({mart}))
    """


def core_games(games: str) -> str:
    released = "g.date_release::VARCHAR"
    return f"""
    SELECT app_id, title, {time(released)}::DATE AS date_release, rating,
           TRY_CAST(positive_ratio AS INT) AS positive_ratio, TRY_CAST(user_reviews AS INT) AS user_reviews,
           TRY_CAST(price_final::VARCHAR AS DECIMAL(38, 18)) AS price_final
    FROM ({games}) g
    WHERE coalesce(length(title), 0) <= 255 AND coalesce(length(rating), 0) <= 255
      AND {is_parseable(released, time(released))} AND abs(coalesce(g.price_final, 0)) < 1e20
      AND coalesce(g.positive_ratio, 0) BETWEEN -2147483648 AND 2147483647
      AND coalesce(g.user_reviews, 0) BETWEEN -2147483648 AND 2147483647
    """


def core_reviews(reviews: str) -> str:
    return f"""
    SELECT * REPLACE (
        strftime(date, '%Y-%m-%d %H:%M:%S') AS date, is_recommended::VARCHAR AS is_recommended,
        TRY_CAST(round_even(hours, 0) AS INT) AS hours
    )
    FROM ({reviews}) r WHERE round_even(coalesce(r.hours, 0), 0) BETWEEN -2147483648 AND 2147483647
    """


OVERVIEW = f"""
SELECT 'price' AS mart, price_category AS group_key, game_count, total_reviews_count, positive_reviews_count,
       NULL::DOUBLE AS value
FROM price_mart
UNION ALL SELECT 'hours', positive_ratio::VARCHAR, NULL, NULL, NULL, avg_hours FROM hours_mart
UNION ALL SELECT 'tags', tag, game_count, NULL, NULL, avg_hours FROM tags_mart
UNION ALL SELECT 'correlation', NULL, NULL, NULL, NULL, spearman_corr FROM ({rating_correlation("FROM hours_mart")})
"""

HOURS_BY_RATING = hours_mart(RETAINED_GAMES, "FROM recommendations")

PRICE_REVIEW_SUMMARY = price_mart(RETAINED_GAMES, "FROM recommendations")

TAGS_SUMMARY = tags_mart("FROM games_metadata", "FROM recommendations")

RATING_HOURS_CORRELATION = rating_correlation(HOURS_BY_RATING)

CORE_GAMES = core_games("FROM games")

CORE_REVIEWS = core_reviews("FROM recommendations")

CORE_USERS = "SELECT * FROM users"

CORE_METADATA = "SELECT * FROM games_metadata WHERE len(tags) > 0"

REVIEW_FACTS = """
SELECT review_id, r.app_id, r.user_id, date, is_recommended, hours, price_final, positive_ratio, products,
       coalesce(len(tags), 0)::INT AS tag_count
FROM recommendations r
LEFT JOIN (
    SELECT app_id, max(price_final) AS price_final, max(positive_ratio) AS positive_ratio FROM games GROUP BY app_id
) USING (app_id)
LEFT JOIN (SELECT user_id, max(products) AS products FROM users GROUP BY user_id) USING (user_id)
LEFT JOIN games_metadata USING (app_id)
"""

METADATA_WITH_NEW_GAMES = f"""
SELECT * FROM games_metadata UNION ALL SELECT * FROM ({FIRST_TAG_LISTS}) ANTI JOIN games_metadata USING (app_id)
"""

MERGED_REVIEWS = f"""
WITH latest AS (SELECT DISTINCT ON (review_id) * FROM ({NUMBERED_REVIEWS}) ORDER BY review_id, line_no DESC)
SELECT * FROM recommendations ANTI JOIN latest USING (review_id)
UNION ALL SELECT * EXCLUDE (line_no) FROM latest
"""

MONTHLY_COUNTS_AFTER_APPEND = f"""
WITH earliest AS (SELECT DISTINCT ON (review_id) * FROM ({NUMBERED_REVIEWS}) ORDER BY review_id, line_no)
SELECT date_trunc('month', date)::DATE AS review_month, count(*) AS review_count, count(*) FILTER (added) AS added_count
FROM (
    SELECT date, false AS added FROM recommendations
    UNION ALL SELECT date, true FROM earliest ANTI JOIN recommendations USING (review_id)
) GROUP BY review_month
"""

HOURS_BY_RATING_AFTER_DELIVERY = hours_mart(
    RETAINED_GAMES, f"FROM recommendations UNION ALL {ACCEPTED_REVIEWS}"
)


def marts_until(month: str) -> str:
    """One snapshot of the marts' history, for the first day of its month."""
    reviews = f"FROM recommendations WHERE date_trunc('month', date) <= DATE '{month}'"
    return f"""
    WITH hours_mart AS ({hours_mart(RETAINED_GAMES, reviews)}), price_mart AS ({price_mart(RETAINED_GAMES, reviews)}),
    tags_mart AS ({tags_mart("FROM games_metadata", reviews)})
    SELECT DATE '{month}' AS snapshot_month, * FROM ({OVERVIEW})
    """
