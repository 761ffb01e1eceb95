SELECT server_id, window_start_sec, max_net_in, max_disk_io,
       CASE WHEN NOT two_sided THEN 'one_sided' WHEN place <= 2 THEN 'warm_up'
            WHEN max_net_in IS NULL OR max_disk_io IS NULL THEN 'null_partner' END AS reason
FROM net_disk_windows WHERE (max_net_in > 5534.73 OR max_disk_io > 1737.83) AND reason IS NOT NULL
