SELECT server_id, window_start_sec, window_start_sec + 30 AS window_end_sec, count(*) AS disk_rows,
       max(disk_io) AS max_disk_io, avg(disk_io) AS avg_disk_io
FROM windowed WHERE origin = 'landed' AND feed = 'disk' GROUP BY ALL
