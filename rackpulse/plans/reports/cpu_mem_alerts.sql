SELECT server_id, strftime(window_start, '%H:%M:%S') AS window_start, strftime(window_end, '%H:%M:%S') AS window_end,
       avg_cpu, avg_mem, alert
FROM cpu_mem_reports WHERE origin = 'landed'
