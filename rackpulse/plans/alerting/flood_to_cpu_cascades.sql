SELECT onsets.server_id, onsets.sec AS onset_sec, max(cpu_load) AS peak_cpu,
       min(cpu.sec - onsets.sec) FILTER (cpu_load > 81.73) AS cpu_delay_sec
FROM onsets
LEFT JOIN (SELECT *, round(cpu_pct::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS cpu_load FROM landed WHERE feed = 'cpu') cpu
       ON cpu.server_id = onsets.server_id AND cpu.sec BETWEEN onsets.sec + 1 AND onsets.sec + 60
GROUP BY ALL
