SELECT ts_text AS ts, raw_id AS server_id, cpu_pct, mem_pct, net_in, net_out, disk_io, sendable
FROM cleaned WHERE origin = 'source'
