WITH on_time AS (
    SELECT *, logged_at - to_microseconds(delay_us) AS sampled_at
    FROM logged WHERE feed IN ('net', 'disk') AND delay_us BETWEEN -5000000 AND 20000000
)
SELECT server_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
       CASE WHEN max_net_in > 5534.73 AND max_disk_io > 1737.83 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 5534.73 AND max_disk_io IS NOT NULL THEN 'Possible DDoS'
            WHEN max_net_in IS NOT NULL AND max_disk_io > 1737.83 THEN 'Disk thrash suspected' END AS alert
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, sampled_at) - to_seconds(unnest([0, 10, 20])) AS window_start
      FROM on_time)
GROUP BY server_id, window_start HAVING count(DISTINCT feed) = 2
