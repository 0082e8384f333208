"""What the quality checks must return, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from functools import partial

from playmill.functions.duckdb_sql import (
    band,
    truncate_number,
    flag,
    missing,
    number,
    is_parseable,
    text,
    time,
    whole,
)
from playmill.plans import duckdb_sql as jobs

_LONG = partial(whole, data_type="BIGINT")
_INT = partial(whole, data_type="INT")

FORMATS = {
    "raw_games": {
        "app_id": _LONG,
        "title": text,
        "date_release": time,
        "win": flag,
        "mac": flag,
        "linux": flag,
        "rating": text,
        "positive_ratio": _LONG,
        "user_reviews": _LONG,
        "price_final": number,
        "price_original": number,
        "discount": number,
        "steam_deck": flag,
    },
    "raw_recommendations": {
        "app_id": _LONG,
        "helpful": _INT,
        "funny": _INT,
        "date": time,
        "is_recommended": flag,
        "hours": number,
        "user_id": _LONG,
        "review_id": _LONG,
    },
    "raw_users": {"user_id": _LONG, "products": _INT, "reviews": _INT},
}


def leniently_typed(table: str, records: str) -> str:
    columns = ", ".join(
        f"{read(f'r.{name}')} AS {name}" for name, read in FORMATS[table].items()
    )
    return f"SELECT {columns} FROM ({records}) r"


def _complete_records(table: str) -> str:
    return f"SELECT * EXCLUDE (line_no) FROM {table} WHERE NOT ({' OR '.join(map(missing, FORMATS[table]))})"


def _clean(table: str) -> str:
    different = f"SELECT DISTINCT * FROM ({_complete_records(table)})"
    return f"SELECT * FROM ({leniently_typed(table, different)}) WHERE COLUMNS(*) IS NOT NULL"


def _cleaning_losses(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, records AS rows_read, records - complete AS incomplete_count,
           complete - different AS duplicate_count, different - kept AS unconvertible_count, kept AS kept_count
    FROM (
        SELECT (SELECT count(*) FROM {table}) AS records, (SELECT count(*) FROM ({_complete_records(table)})) AS complete,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_complete_records(table)}))) AS different,
               (SELECT count(*) FROM ({_clean(table)})) AS kept
    )
    """


def _profile(table: str, name: str) -> str:
    read = number if FORMATS[table][name] in (_LONG, _INT) else FORMATS[table][name]
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({missing(name)}) AS missing_count,
           count({text(name)}) - count({read(name)}) AS unreadable_count,
           count(DISTINCT {text(name)}) AS distinct_count, max(length({text(name)}))::INT AS max_length
    FROM {table}
    """


def _audit(table: str, key: str, parent: str | None = None) -> str:
    orphans = (
        f"SELECT count({key}) FROM {table} ANTI JOIN {parent} USING ({key})"
        if parent
        else "NULL::BIGINT"
    )
    per_value = (
        f"SELECT count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"
    )
    return f"""
    SELECT '{table}.{key}' AS key_name, count(*) AS row_count, count(*) - count({key}) AS null_count,
           count(DISTINCT {key}) AS distinct_count,
           (SELECT count(*) FROM ({per_value}) WHERE copies > 1) AS repeated_count,
           (SELECT coalesce(max(copies), 0) FROM ({per_value})) AS max_rows, ({orphans}) AS orphan_count
    FROM {table}
    """


CLEAN_GAMES = _clean("raw_games")

CLEAN_REVIEWS = _clean("raw_recommendations")

CLEAN_USERS = _clean("raw_users")

CLEANING_LOSSES = " UNION ALL ".join(map(_cleaning_losses, FORMATS))

DELIVERY_PROFILE = " UNION ALL ".join(
    _profile(table, name) for table in FORMATS for name in FORMATS[table]
)

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _audit("games", "app_id"),
        _audit("users", "user_id"),
        _audit("games_metadata", "app_id", "games"),
        _audit("recommendations", "review_id"),
        _audit("recommendations", "app_id", "games"),
        _audit("recommendations", "user_id", "users"),
    ]
)

GAME_PRICE_CHANGES = f"""
WITH delivered AS (
    SELECT DISTINCT ON (id) {_LONG("app_id")} AS id, {number("price_final")} AS new_price
    FROM raw_games ORDER BY id, line_no DESC
), catalog AS (SELECT app_id, max(price_final) AS old_price FROM games GROUP BY app_id)
SELECT id AS app_id, CASE WHEN c.app_id IS NULL THEN 'new' ELSE 'changed' END AS status, old_price, new_price
FROM delivered LEFT JOIN catalog c ON id = c.app_id
WHERE id IS NOT NULL AND (c.app_id IS NULL OR old_price IS DISTINCT FROM new_price)
"""

USER_REVIEW_RECONCILIATION = """
WITH stated AS (SELECT user_id, max(reviews) AS stated_reviews FROM users GROUP BY user_id),
found AS (SELECT user_id, count(DISTINCT review_id) AS different FROM recommendations GROUP BY user_id)
SELECT * FROM (
    SELECT user_id, stated_reviews, coalesce(different, 0) AS found_reviews, CASE
        WHEN stated.user_id IS NULL THEN 'unknown_user' WHEN stated_reviews IS NULL THEN 'unstated'
        WHEN found_reviews < stated_reviews THEN 'fewer' WHEN found_reviews > stated_reviews THEN 'more' END AS status
    FROM stated FULL JOIN found USING (user_id)
) WHERE user_id IS NOT NULL AND status IS NOT NULL
"""

UNBANDED_PRICES = f"""
SELECT reason, count(DISTINCT app_id) AS game_count, count(*) AS review_count
FROM recommendations JOIN (
    SELECT DISTINCT app_id, CASE
        WHEN price_final = 0 THEN 'free' WHEN price_final < 1 THEN 'below_bands'
        WHEN price_final <= 300 THEN 'between_bands' WHEN price_final > 300 THEN 'above_bands'
        ELSE 'no_price' END AS reason
    FROM ({jobs.RETAINED_GAMES}) WHERE {band("price_final")} IS NULL
) USING (app_id) GROUP BY reason
"""

TAG_SPELLING_VARIANTS = rf"""
WITH tags AS (
    SELECT *, lower(nfc_normalize(regexp_replace(trim(tag, ' '), '[\x00-\x08\x0E-\x1F\p{{Cf}}]', '', 'g'))) AS plain
    FROM ({jobs.TAGS_SUMMARY})
)
SELECT t.tag, t.game_count, usual.tag AS usual_tag, usual.game_count AS usual_game_count
FROM tags t JOIN (SELECT DISTINCT ON (plain) * FROM tags ORDER BY plain, game_count DESC, tag) usual USING (plain)
WHERE t.tag <> usual.tag
"""

_CLEANED_HOURS = jobs.hours_mart(
    f"SELECT DISTINCT * FROM ({jobs.RETAINED_GAMES}) WHERE COLUMNS(*) IS NOT NULL",
    "SELECT DISTINCT * FROM recommendations WHERE COLUMNS(*) IS NOT NULL",
)

CLEANING_EFFECT_ON_HOURS = f"""
SELECT loaded.*, cleaned.avg_hours AS cleaned_hours, cleaned.avg_hours - loaded.avg_hours AS change
FROM ({jobs.HOURS_BY_RATING}) loaded LEFT JOIN ({_CLEANED_HOURS}) cleaned USING (positive_ratio)
"""


def _missing_or_invalid_clause(name: str, data_type: str) -> str:
    return f"WHEN {truncate_number(name, data_type)} IS NULL THEN '{name} is missing or not a valid {data_type}'"


REJECTION_REASONS = f"""
WITH bad_ids AS (
    SELECT line_no FROM ({jobs.JSON_MEMBERS}) SEMI JOIN ({jobs.JSON_TAGS}) USING (line_no)
    ANTI JOIN ({jobs.ACCEPTED_TAG_LISTS}) USING (line_no)
    WHERE name = 'app_id' AND (kind <> 'VARCHAR' OR regexp_full_match(value ->> '$', ' *[+-]?[0-9]+ *'))
), faults (table_name, reason) AS (
    SELECT 'raw_users', CASE {_missing_or_invalid_clause("user_id", "bigint")} {_missing_or_invalid_clause("products", "int")} {_missing_or_invalid_clause("reviews", "int")} END
    FROM raw_users
    UNION ALL SELECT 'raw_recommendations', CASE
        {_missing_or_invalid_clause("app_id", "bigint")} {_missing_or_invalid_clause("helpful", "int")} {_missing_or_invalid_clause("funny", "int")}
        WHEN NOT {is_parseable("hours", number("hours"))} THEN 'hours is not a valid double'
        {_missing_or_invalid_clause("user_id", "bigint")} {_missing_or_invalid_clause("review_id", "bigint")} END
    FROM raw_recommendations
    UNION ALL SELECT 'raw_metadata', CASE
        WHEN NOT json_valid(line) OR NOT starts_with(trim(line), '{{') THEN 'not a JSON object'
        WHEN line_no IN (FROM bad_ids) THEN 'app_id is not a 64-bit integer' END
    FROM raw_metadata
)
SELECT *, count(*) AS record_count FROM faults WHERE reason IS NOT NULL GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"max('{name}') FILTER (stored.review_id IS NOT NULL AND stored.{name} IS DISTINCT FROM latest.{name})"
    for name in FORMATS["raw_recommendations"]
)

REVIEW_CHANGES = f"""
WITH latest AS (SELECT DISTINCT ON (review_id) * FROM ({jobs.NUMBERED_REVIEWS}) ORDER BY review_id, line_no DESC),
compared AS (
    SELECT count(stored.review_id) AS stored_rows, nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
    FROM latest LEFT JOIN recommendations stored ON stored.review_id = latest.review_id GROUP BY latest.review_id
)
SELECT CASE WHEN stored_rows = 0 THEN 'new' WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'edited' END AS status,
       changed_columns, count(*) AS review_count, sum(stored_rows)::BIGINT AS replaced_rows
FROM compared GROUP BY ALL
"""
