SELECT feed, ts, server_id, coalesce(cpu_pct, mem_pct) AS reading FROM percentages WHERE origin = 'landed'
