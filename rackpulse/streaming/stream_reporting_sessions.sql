WITH marked AS (
    SELECT server_id, sec, sec - lag(sec) OVER (PARTITION BY server_id ORDER BY sec) > 30 AS breaks
    FROM logged WHERE feed IS NOT NULL
)
SELECT server_id, min(sec) AS start_sec, max(sec) AS end_sec, count(*) AS messages
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY server_id ORDER BY sec) AS session_no FROM marked)
GROUP BY server_id, session_no
