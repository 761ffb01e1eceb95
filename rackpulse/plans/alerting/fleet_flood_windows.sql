SELECT window_start_sec, count(*) AS reporting_servers, count(*) FILTER (max_net_in > 5534.73) AS flooded_servers,
       sum(max_net_in) FILTER (max_net_in > 5534.73) AS flood_volume,
       first(server_id ORDER BY max_net_in DESC, server_id) AS worst_server
FROM net_disk_windows WHERE max_net_in IS NOT NULL
GROUP BY window_start_sec HAVING flooded_servers >= 3 AND 5 * flooded_servers >= reporting_servers
