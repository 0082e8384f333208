"""The models that have an exact answer, by brute force in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from playmill.reports.duckdb_sql import DISTINCT_GAME_TAGS

CO_RECOMMENDED_GAMES = """
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS fans
    FROM (SELECT DISTINCT user_id, app_id FROM recommendations WHERE is_recommended AND user_id IS NOT NULL)
)
SELECT a.app_id, row_number() OVER (PARTITION BY a.app_id ORDER BY count(*) DESC, b.app_id)::INT AS place,
       b.app_id AS other_app_id, count(*) AS shared_users, count(*) / sqrt(max(a.fans) * max(b.fans)) AS cosine
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.app_id <> b.app_id
GROUP BY a.app_id, b.app_id HAVING count(*) >= 2 QUALIFY place <= 10
"""

SIMILAR_GAMES = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY app_id) AS size FROM ({DISTINCT_GAME_TAGS}) QUALIFY size >= 5)
SELECT a.app_id AS app_id_a, b.app_id AS app_id_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM tagged a JOIN tagged b ON a.tag = b.tag AND a.app_id < b.app_id
GROUP BY a.app_id, b.app_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

FREQUENT_TAG_SETS = f"""
WITH RECURSIVE tagged AS ({DISTINCT_GAME_TAGS}),
needed AS (SELECT greatest(20, count(DISTINCT app_id) / 100) FROM tagged),
grown AS (
    SELECT app_id, [tag] AS tags FROM tagged QUALIFY count(*) OVER (PARTITION BY tag) >= (FROM needed)
    UNION ALL
    SELECT app_id, list_append(g.tags, tag) FROM grown g JOIN tagged USING (app_id) WHERE tag > g.tags[-1]
    QUALIFY count(*) OVER (PARTITION BY g.tags, tag) >= (FROM needed)
)
SELECT tags, len(tags)::INT AS set_size, count(*) AS game_count FROM grown GROUP BY tags
"""

GAME_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, app_id FROM recommendations WHERE user_id IS NOT NULL AND app_id IS NOT NULL
), reach (app_id, component_id) USING KEY (app_id) AS (
    SELECT DISTINCT app_id, app_id FROM links
    UNION ALL
    SELECT app_id, min(lowest)
    FROM (SELECT user_id, min(component_id) AS lowest FROM reach JOIN links USING (app_id) GROUP BY user_id)
    JOIN links USING (user_id) JOIN recurring.reach known USING (app_id)
    GROUP BY app_id HAVING min(lowest) < min(known.component_id)
)
SELECT * FROM reach JOIN (
    SELECT component_id, count(DISTINCT app_id) AS game_count, count(DISTINCT user_id) AS user_count
    FROM reach JOIN links USING (app_id) GROUP BY component_id
) USING (component_id)
"""

GAME_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT unnest([app_id_a, app_id_b]) AS one, unnest([app_id_b, app_id_a]) AS other FROM ({SIMILAR_GAMES})
), reach (app_id, kin) AS (
    SELECT app_id, app_id FROM ({DISTINCT_GAME_TAGS}) GROUP BY app_id HAVING count(*) >= 5
    UNION
    SELECT app_id, other FROM reach JOIN links ON kin = one
)
SELECT app_id, min(kin) AS family_id, count(*) OVER (PARTITION BY min(kin)) AS family_size FROM reach GROUP BY app_id
"""
