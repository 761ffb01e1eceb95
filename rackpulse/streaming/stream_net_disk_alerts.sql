SELECT server_id, window_start_sec, max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
       CASE WHEN max_net_in > 5534.73 AND max_disk_io > 1737.83 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 5534.73 AND max_disk_io IS NOT NULL THEN 'Possible DDoS'
            WHEN max_net_in IS NOT NULL AND max_disk_io > 1737.83 THEN 'Disk thrash suspected' END AS alert
FROM windowed WHERE origin = 'log' AND feed IN ('net', 'disk')
GROUP BY server_id, window_start_sec HAVING count(DISTINCT feed) = 2
