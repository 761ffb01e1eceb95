SELECT server_id, ts, strftime(ts, '%H:%M:%S') AS clock FROM cpu_data
