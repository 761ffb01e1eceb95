SELECT server_id, clocks[1] AS window_start, clocks[2] AS window_end, max_net_in, max_disk_io, alert
FROM net_disk_reports WHERE origin = 'landed' AND place > 2
