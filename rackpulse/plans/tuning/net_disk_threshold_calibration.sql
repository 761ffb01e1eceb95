WITH peaks AS (
    SELECT server_id, 'net_in' AS metric, max_net_in AS peak, max_net_in > 5534.73 AS above FROM net_disk_windows
    UNION ALL SELECT server_id, 'disk_io', max_disk_io, max_disk_io > 1737.83 FROM net_disk_windows
)
SELECT if(server_id IS NULL, 'fleet', 'server') AS grain, server_id, metric, count(*) AS window_count,
       list(peak ORDER BY peak)[(95 * count(*) + 99) // 100] AS p95,
       list(peak ORDER BY peak)[(99 * count(*) + 99) // 100] AS p99,
       count(*) FILTER (above) AS above_current
FROM peaks WHERE peak IS NOT NULL GROUP BY GROUPING SETS ((metric, server_id), (metric))
