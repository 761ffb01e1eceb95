SELECT feed, nullif(ts_text, '') AS ts, nullif(raw_id, '') AS server_id, coalesce(cpu_pct, mem_pct) AS reading
FROM cleaned WHERE origin = 'log' AND feed IN ('cpu', 'mem') AND failure IS NULL
