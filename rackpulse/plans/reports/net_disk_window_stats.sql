SELECT server_id, window_start_sec, window_start_sec + 30 AS window_end_sec,
       count(*) FILTER (feed = 'net') AS net_rows, count(*) FILTER (feed = 'disk') AS disk_rows,
       max(net_in) AS max_net_in, avg(net_in) AS avg_net_in, max(net_out) AS max_net_out, avg(net_out) AS avg_net_out,
       max(disk_io) AS max_disk_io, avg(disk_io) AS avg_disk_io
FROM windowed WHERE origin = 'landed' AND feed IN ('net', 'disk') GROUP BY ALL
