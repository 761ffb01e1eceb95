WITH breached AS (
    SELECT server_id, window_start_sec, 'net_in' AS metric FROM net_disk_windows WHERE max_net_in > 5534.73
    UNION ALL SELECT server_id, window_start_sec, 'disk_io' FROM net_disk_windows WHERE max_disk_io > 1737.83
),
judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM incidents i WHERE i.server_id = breached.server_id
                          AND start_sec < window_start_sec + 30 AND end_sec > window_start_sec) AS unexplained
    FROM breached
)
SELECT server_id, metric, count(*) AS breached_windows, count(*) FILTER (unexplained) AS unexplained_windows,
       avg(unexplained::INT) AS false_alarm_rate
FROM judged GROUP BY ALL
