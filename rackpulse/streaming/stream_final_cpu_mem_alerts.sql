WITH on_time AS (
    SELECT feed, raw_id AS server_id, logged_at - to_microseconds(delay_us) AS sampled_at,
           round(TRY_CAST(coalesce(cpu_pct, mem_pct) AS FLOAT)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)
               ::VARCHAR::FLOAT::DOUBLE AS reading
    FROM logged
    WHERE feed IN ('cpu', 'mem') AND raw_id <> '' AND within_day AND delay_us BETWEEN -5000000 AND 20000000
),
windowed_pairs AS (
    SELECT server_id, cpu.reading AS cpu_pct, mem.reading AS mem_pct,
           time_bucket(INTERVAL 10 SECOND, sampled_at) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM on_time cpu JOIN on_time mem USING (server_id, sampled_at)
    WHERE cpu.feed = 'cpu' AND mem.feed = 'mem'
)
SELECT server_id, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       round(avg(cpu_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_cpu,
       round(avg(mem_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_mem,
       CASE WHEN avg_cpu > 81.73 AND avg_mem > 78.31 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 81.73 AND avg_mem IS NOT NULL THEN 'CPU spike suspected'
            WHEN avg_cpu IS NOT NULL AND avg_mem > 78.31 THEN 'Memory saturation suspected' END AS alert
FROM windowed_pairs
GROUP BY server_id, window_start
