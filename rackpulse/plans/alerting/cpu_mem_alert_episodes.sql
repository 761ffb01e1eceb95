SELECT server_id, min(window_start) AS started_at, max(window_start) + INTERVAL 30 SECOND AS ended_at, alert,
       count(*) AS window_count, max(avg_cpu) AS peak_cpu, max(avg_mem) AS peak_mem
FROM (SELECT *,
             epoch(window_start) - 10 * row_number() OVER (PARTITION BY server_id, alert ORDER BY window_start) AS run
      FROM pair_windows WHERE origin = 'landed' AND alert IS NOT NULL)
GROUP BY server_id, alert, run
