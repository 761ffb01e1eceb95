SELECT server_id, ts, count(*) AS pairs, avg(cpu_pct) AS cpu_pct, avg(mem_pct) AS mem_pct
FROM pairs WHERE origin = 'landed' GROUP BY ALL
