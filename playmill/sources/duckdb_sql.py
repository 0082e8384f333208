"""What the exports must hand back, stated independently in DuckDB SQL. The tests compare the two."""

EXPORTED_REVIEWS = "SELECT * REPLACE (strftime(date, '%Y-%m-%d %H:%M:%S') AS date) FROM recommendations"

REVIEWS_TRUNCATED_TO_SECONDS = (
    "SELECT * REPLACE (date_trunc('second', date) AS date) FROM recommendations"
)

REPORTED_REVIEW_COUNTS = "SELECT user_id, reviews AS stated_reviews FROM users"
