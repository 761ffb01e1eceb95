SELECT *, list_reduce(list(avg_cpu) OVER (PARTITION BY server_id ORDER BY bucket_start),
                      lambda smoothed, mean: 0.1 * mean + 0.9 * smoothed) AS smoothed_cpu
FROM (SELECT server_id, time_bucket(INTERVAL 10 SECOND, ts) AS bucket_start, avg(cpu_pct) AS avg_cpu
      FROM landed WHERE cpu_pct IS NOT NULL GROUP BY ALL)
