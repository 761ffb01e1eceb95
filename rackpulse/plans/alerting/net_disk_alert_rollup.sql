SELECT ['server_hour', 'server', 'hour', 'total'][grouping(server_id, hour_no) + 1] AS grain, server_id, hour_no,
       count(*) AS window_count, count(*) FILTER (net AND disk) AS both_alerts,
       count(*) FILTER (net AND NOT disk) AS net_alerts, count(*) FILTER (disk AND NOT net) AS disk_alerts
FROM (SELECT server_id, floor(window_start_sec / 3600)::INT AS hour_no,
             max_net_in > 5534.73 AS net, max_disk_io > 1737.83 AS disk
      FROM net_disk_windows WHERE two_sided AND place > 2)
GROUP BY CUBE (server_id, hour_no) HAVING count(*) > 0
