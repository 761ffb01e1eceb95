WITH RECURSIVE servers AS (SELECT server_id, list(DISTINCT sec // 60) AS minutes FROM flooded_seconds GROUP BY ALL),
links AS (
    SELECT a.server_id, b.server_id AS other FROM servers a
    JOIN servers b
      ON len(list_intersect(a.minutes, b.minutes)) >= greatest(2, len(list_distinct(a.minutes || b.minutes)) / 3)
),
reached AS (
    SELECT server_id, server_id AS other FROM servers
    UNION SELECT reached.server_id, links.other FROM reached JOIN links ON links.server_id = reached.other
)
SELECT server_id, len(minutes) AS flooded_minutes, min(other) AS group_id, count(*) AS group_size
FROM servers JOIN reached USING (server_id) GROUP BY ALL
