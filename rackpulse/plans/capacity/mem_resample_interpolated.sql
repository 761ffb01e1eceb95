WITH points AS (
    SELECT server_id, epoch_us(ts) AS us, avg(mem_pct) AS level FROM landed WHERE mem_pct IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT server_id, unnest(generate_series((min(us) + 9999999) // 10000000 * 10000000, max(us), 10000000)) AS us
    FROM points GROUP BY server_id
)
SELECT grid.server_id, make_timestamp(grid.us) AS grid_ts,
       CASE WHEN a.us = grid.us THEN a.level
            WHEN b.us - a.us <= 60000000
            THEN a.level + (b.level - a.level) * (grid.us - a.us) / (b.us - a.us) END AS mem_pct,
       CASE WHEN a.us = grid.us THEN 'observed'
            WHEN b.us - a.us <= 60000000 THEN 'interpolated' ELSE 'missing' END AS origin
FROM grid
ASOF JOIN points a ON grid.server_id = a.server_id AND grid.us >= a.us
ASOF JOIN points b ON grid.server_id = b.server_id AND grid.us <= b.us
