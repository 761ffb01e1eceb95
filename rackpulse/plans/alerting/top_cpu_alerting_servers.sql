SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY hot_windows DESC, server_id)::INT AS place,
       server_id, hot_windows, peak_cpu
FROM (SELECT date_trunc('hour', window_start) AS hour_start, server_id,
             count(*) AS hot_windows, max(cpu_load) AS peak_cpu
      FROM cpu_loads WHERE cpu_load > 81.73 GROUP BY ALL)
QUALIFY place <= 10
