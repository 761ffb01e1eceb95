SELECT server_id, epoch(window_start)::BIGINT AS window_start_sec, avg_cpu, avg_mem, alert
FROM pair_windows WHERE origin = 'log'
