SELECT server_id, window_start, window_end FROM cpu_mem_reports WHERE origin = 'landed'
