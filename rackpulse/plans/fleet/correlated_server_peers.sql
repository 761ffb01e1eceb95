WITH series AS (
    SELECT server_id, sec // 60 AS minute_no, avg(cpu_pct) AS level FROM landed WHERE cpu_pct IS NOT NULL GROUP BY ALL
),
comparable AS (
    SELECT a.server_id, b.server_id AS peer_id, count(*) AS shared_minutes, corr(a.level, b.level) AS correlation
    FROM series a JOIN series b USING (minute_no) WHERE a.server_id <> b.server_id
    GROUP BY ALL HAVING count(*) >= 10 AND stddev_pop(a.level) > 0.01 AND stddev_pop(b.level) > 0.01
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY round(correlation, 6) DESC, peer_id)::INT AS place,
       peer_id, shared_minutes, correlation
FROM comparable QUALIFY place <= 3
