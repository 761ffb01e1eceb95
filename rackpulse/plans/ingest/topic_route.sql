SELECT topic, partition_no, offset_no, feed, failure AS reason,
       nullif(ts_text, '') AS ts, nullif(raw_id, '') AS server_id,
       cpu_pct, mem_pct, net_in, net_out, disk_io
FROM cleaned WHERE origin = 'log' AND feed IS NOT NULL
