SELECT server_id, window_start_sec, exact_net_in AS max_net_in, exact_disk_io AS max_disk_io
FROM net_disk_reports WHERE origin = 'landed'
