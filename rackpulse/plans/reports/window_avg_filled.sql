SELECT server_id, window_start, window_end, avg_cpu, avg_mem FROM cpu_mem_reports WHERE origin = 'landed'
