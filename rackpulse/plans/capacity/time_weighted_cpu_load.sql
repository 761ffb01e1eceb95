WITH points AS (SELECT server_id, ts, max(cpu_pct) AS cpu_pct FROM landed WHERE cpu_pct IS NOT NULL GROUP BY ALL),
holds AS (
    SELECT *, round(cpu_pct::VARCHAR::DECIMAL(38, 18), 2) AS cpu_load,
           lead(ts) OVER (PARTITION BY server_id ORDER BY ts) AS next_ts,
           least(coalesce(epoch_us(next_ts) - epoch_us(ts), 0) / 1e6, 30) AS held
    FROM points
)
SELECT server_id, sum(held) AS covered_sec, sum(held * cpu_pct) / sum(held) AS mean_cpu,
       sum(if(cpu_load < 10, held, 0)) AS idle_sec, sum(if(cpu_load > 81.73, held, 0)) AS hot_sec
FROM holds GROUP BY server_id HAVING count(*) > 1
