SELECT server_id, window_start_sec, round(avg(cpu_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_cpu,
       round(avg(mem_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_mem,
       max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
       nullif(concat_ws(',', if(avg_cpu > 81.73, 'cpu', NULL), if(avg_mem > 78.31, 'mem', NULL),
                        if(max_net_in > 5534.73, 'net', NULL), if(max_disk_io > 1737.83, 'disk', NULL)), '') AS breached
FROM windowed WHERE origin = 'landed' GROUP BY server_id, window_start_sec
