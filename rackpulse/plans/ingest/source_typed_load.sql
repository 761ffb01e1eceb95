SELECT server_id, sec, (sec // 3600)::INT AS hour_no,
       printf('%02d:%02d:%02d', sec // 3600, sec % 3600 // 60, sec % 60) AS clock,
       cpu_pct, mem_pct, net_in, net_out, disk_io
FROM samples
