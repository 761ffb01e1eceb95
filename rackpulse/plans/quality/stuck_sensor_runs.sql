WITH points AS (SELECT server_id, metric, sec, max(reading) AS reading FROM sample_readings GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, metric ORDER BY sec)
              - row_number() OVER (PARTITION BY server_id, metric, reading ORDER BY sec) AS run
    FROM points
)
SELECT server_id, metric, min(sec) AS start_sec, max(sec) AS end_sec, count(*) AS points, reading
FROM runs GROUP BY server_id, metric, reading, run HAVING count(*) >= 6
