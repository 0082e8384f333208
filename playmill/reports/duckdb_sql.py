"""What the exact reports must return, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from playmill.functions.duckdb_sql import band, time
from playmill.plans.duckdb_sql import GAME_PLAYTIME, RETAINED_GAMES, mean_rank

DISTINCT_GAME_TAGS = """
SELECT DISTINCT * FROM (SELECT app_id, unnest(tags) AS tag FROM games_metadata) WHERE tag IS NOT NULL
"""

_RATED_AND_PLAYED = f"""
SELECT app_id, x, avg_hours AS y
FROM (SELECT app_id, max(positive_ratio) AS x FROM games GROUP BY app_id) JOIN ({GAME_PLAYTIME}) USING (app_id)
WHERE x IS NOT NULL AND avg_hours IS NOT NULL
"""


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


GAME_SCORECARD = """
SELECT g.app_id, stated_ratio, count(r.app_id) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(*) FILTER (is_recommended) AS positive_count, 100 * avg(is_recommended::INT) AS observed_ratio,
       avg(hours) AS avg_hours, max(date) AS last_review
FROM (SELECT app_id, max(positive_ratio) AS stated_ratio FROM games WHERE app_id IS NOT NULL GROUP BY app_id) g
LEFT JOIN recommendations r ON g.app_id = r.app_id
GROUP BY g.app_id, stated_ratio
"""

TOP_HELPFUL_REVIEWS = """
SELECT app_id, is_recommended,
       row_number() OVER (PARTITION BY app_id, is_recommended ORDER BY max(helpful) DESC, review_id)::INT AS place,
       review_id, max(helpful) AS helpful
FROM recommendations WHERE COLUMNS(['app_id', 'is_recommended', 'review_id', 'helpful']) IS NOT NULL
GROUP BY app_id, is_recommended, review_id QUALIFY place <= 3
"""

ROLLING_GAME_APPROVAL = """
SELECT app_id, review_day, day_count, (sum(day_count) OVER recent)::BIGINT AS recent_count,
       sum(positive) OVER recent / sum(day_count) OVER recent AS recent_share,
       (sum(day_count) OVER so_far)::BIGINT AS total_count,
       sum(positive) OVER so_far / sum(day_count) OVER so_far AS total_share
FROM (
    SELECT app_id, date::DATE AS review_day, count(*) AS day_count, count(*) FILTER (is_recommended) AS positive
    FROM recommendations WHERE COLUMNS(['app_id', 'date', 'is_recommended']) IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY app_id ORDER BY review_day),
       recent AS (PARTITION BY app_id ORDER BY review_day RANGE INTERVAL 29 DAYS PRECEDING)
"""

NEGATIVE_REVIEW_BURSTS = """
WITH daily AS (
    SELECT app_id, date::DATE AS review_day, count(DISTINCT user_id) AS negative_count FROM recommendations
    WHERE NOT is_recommended AND app_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(earlier.negative_count), 0) / 28 AS baseline
FROM daily d LEFT JOIN daily earlier ON d.app_id = earlier.app_id AND d.review_day - earlier.review_day BETWEEN 1 AND 28
WHERE d.negative_count >= 5
GROUP BY ALL HAVING 28 * d.negative_count >= 10 * coalesce(sum(earlier.negative_count), 0)
"""

REVIEWS_BY_GAME_AGE = f"""
SELECT date_diff('month', released, date)::INT AS age_months, count(DISTINCT app_id) AS game_count,
       count(*) AS review_count, avg(is_recommended::INT) AS positive_share, avg(hours) AS avg_hours
FROM recommendations
JOIN (SELECT app_id, min({time("date_release")}) AS released FROM games GROUP BY app_id) USING (app_id)
WHERE date IS NOT NULL AND released IS NOT NULL GROUP BY age_months
"""

LATEST_REVIEW_PER_USER_GAME = """
SELECT user_id, app_id, review_id, date, is_recommended, hours, count(*) OVER pair AS version_count,
       count(DISTINCT is_recommended) OVER pair = 2 AS verdict_changed
FROM recommendations WHERE user_id IS NOT NULL AND app_id IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, app_id)
QUALIFY row_number() OVER (
    pair ORDER BY date DESC NULLS LAST, review_id DESC NULLS LAST, hours DESC NULLS LAST, is_recommended DESC NULLS LAST
) = 1
"""

LIBRARY_SIZE_SEGMENTS = """
SELECT CASE WHEN owned >= 1000 THEN '1000+' WHEN owned >= 100 THEN '100-999' WHEN owned >= 10 THEN '10-99'
            WHEN owned >= 1 THEN '1-9' WHEN owned = 0 THEN '0' ELSE 'unknown' END AS segment,
       count(DISTINCT u.user_id) AS user_count, count(DISTINCT r.user_id) AS reviewer_count,
       count(r.user_id) AS review_count, avg(is_recommended::INT) AS positive_share, avg(hours) AS avg_hours
FROM (SELECT user_id, max(products) AS owned FROM users WHERE user_id IS NOT NULL GROUP BY user_id) u
LEFT JOIN recommendations r ON u.user_id = r.user_id
GROUP BY segment
"""

REVIEWER_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(date))::DATE AS cohort_month FROM recommendations
    WHERE user_id IS NOT NULL GROUP BY user_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS month_offset,
       count(DISTINCT user_id) AS active_users, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM recommendations JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
WHERE date IS NOT NULL GROUP BY cohort_month, month_offset, cohort_size
"""

TOP_GAMES_PER_TAG = f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(avg_hours, 6) DESC, app_id)::INT AS place,
       app_id, review_count, avg_hours
FROM ({DISTINCT_GAME_TAGS})
JOIN (SELECT app_id, count(hours) AS review_count, avg(hours) AS avg_hours FROM recommendations GROUP BY app_id)
USING (app_id)
WHERE review_count >= 5 QUALIFY place <= 10
"""

PRICE_TAG_CUBE = f"""
WITH banded AS (
    SELECT app_id, {band("price")} AS price_category
    FROM (SELECT app_id, max(price_final) AS price FROM games GROUP BY app_id)
), tagged AS (SELECT * FROM banded JOIN ({DISTINCT_GAME_TAGS}) USING (app_id)),
members AS (
    SELECT 'band_tag' AS level, price_category, tag, app_id FROM tagged
    UNION ALL SELECT 'tag', NULL, tag, app_id FROM tagged
    UNION ALL SELECT 'band', price_category, NULL, app_id FROM banded
    UNION ALL SELECT 'all', NULL, NULL, app_id FROM banded
)
SELECT level, price_category, tag, count(DISTINCT app_id) AS game_count, count(*) AS review_count,
       count(*) FILTER (is_recommended) AS positive_count
FROM members JOIN recommendations USING (app_id) GROUP BY ALL
"""

TAG_MONTHLY_TREND = f"""
WITH dated AS (
    SELECT app_id, hours, date_trunc('month', date)::DATE AS review_month,
           count(*) OVER (PARTITION BY date_trunc('month', date)) AS month_count
    FROM recommendations WHERE date IS NOT NULL
), monthly AS (
    SELECT tag, review_month, count(*) AS review_count, count(*) / max(month_count) AS review_share,
           avg(hours) AS avg_hours
    FROM dated JOIN ({DISTINCT_GAME_TAGS}) USING (app_id) GROUP BY tag, review_month
)
SELECT m.tag, m.review_month, m.review_count, m.review_share, coalesce(p.review_count, 0) AS previous_count, m.avg_hours
FROM monthly m LEFT JOIN monthly p ON m.tag = p.tag AND p.review_month = m.review_month - INTERVAL 1 MONTH
"""

TAG_COOCCURRENCE = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS games FROM ({DISTINCT_GAME_TAGS}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS game_count,
       count(*) * (SELECT count(DISTINCT app_id) FROM tagged) / (max(a.games) * max(b.games)) AS lift,
       avg(avg_hours) AS avg_hours
FROM tagged a JOIN tagged b USING (app_id) LEFT JOIN ({GAME_PLAYTIME}) USING (app_id)
WHERE a.tag < b.tag GROUP BY a.tag, b.tag
"""

AVERAGE_RANK = (
    f"SELECT review_id, hours, {mean_rank('hours')} AS hours_rank FROM recommendations"
)

HOURS_PERCENTILES_PER_GAME = """
SELECT app_id, count(*) AS review_count, quantile_cont(hours, 0.25) AS p25_hours, median(hours) AS median_hours,
       quantile_cont(hours, 0.75) AS p75_hours, quantile_cont(hours, 0.95) AS p95_hours
FROM recommendations WHERE app_id IS NOT NULL AND hours IS NOT NULL GROUP BY app_id
"""

APPROVAL_BY_PLAYTIME_DECILE = """
SELECT (1 + 10 * below // total)::INT AS decile, count(*) AS review_count, avg(is_recommended::INT) AS positive_share,
       avg(hours) AS avg_hours
FROM (
    SELECT *, rank() OVER (PARTITION BY app_id ORDER BY hours) - 1 AS below,
           count(*) OVER (PARTITION BY app_id) AS total
    FROM recommendations WHERE COLUMNS(['app_id', 'hours', 'is_recommended']) IS NOT NULL
) GROUP BY decile
"""

SPEARMAN_CORRELATION = f"""
SELECT count(*) AS n, coalesce(sum(d * d), 0) AS sum_d_squared,
       1 - 6 * sum_d_squared / nullif(pow(n, 3) - n, 0) AS spearman_corr
FROM (SELECT {mean_rank("hours")} - {mean_rank("helpful")} AS d FROM recommendations)
"""

GAME_LEVEL_CORRELATION = f"""
SELECT count(*) AS game_count, {_correlation("x", "y")} AS pearson_corr, {_correlation("rx", "ry")} AS spearman_corr
FROM (SELECT x, y, {mean_rank("x")} AS rx, {mean_rank("round(y, 6)")} AS ry FROM ({_RATED_AND_PLAYED}))
"""

TAG_RATING_HOURS_CORRELATION = f"""
SELECT tag, count(*) AS game_count, round({_correlation("rx", "ry")}, 9) AS spearman_corr
FROM (
    SELECT tag, {mean_rank("x", "tag")} AS rx, {mean_rank("round(y, 6)", "tag")} AS ry
    FROM ({_RATED_AND_PLAYED}) JOIN ({DISTINCT_GAME_TAGS}) USING (app_id)
) GROUP BY tag HAVING count(*) >= 2
"""

PRICE_BAND_APPROVAL = f"""
WITH approvals AS (
    SELECT app_id, price, avg(is_recommended::INT) AS approval, count(*) AS verdicts
    FROM (SELECT app_id, max(price_final) AS price FROM ({RETAINED_GAMES}) GROUP BY app_id)
    JOIN recommendations USING (app_id) WHERE is_recommended IS NOT NULL GROUP BY app_id, price
)
SELECT {band("price")} AS price_category, count(*) AS game_count, avg(approval) AS mean_approval,
       1.959963984540054 * sqrt(var_samp(approval) / count(*)) AS margin,
       sum(approval * verdicts) / sum(verdicts) AS pooled_approval
FROM approvals GROUP BY 1
"""
