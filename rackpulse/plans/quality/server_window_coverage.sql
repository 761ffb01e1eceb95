SELECT server_id, date_trunc('hour', window_start) AS hour_start, count(*) AS window_count,
       count(*) FILTER (filled) AS filled_windows, avg(filled::INT) AS coverage
FROM cpu_mem_reports WHERE origin = 'landed' GROUP BY ALL
