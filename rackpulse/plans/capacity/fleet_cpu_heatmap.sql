SELECT *, readings / sum(readings) OVER (PARTITION BY minute_start) AS share
FROM (SELECT date_trunc('minute', ts) AS minute_start, least(floor(cpu_pct / 5) * 5, 95)::INT AS band_low,
             count(*) AS readings, count(DISTINCT server_id) AS servers
      FROM landed WHERE cpu_pct BETWEEN 0 AND 100 GROUP BY ALL)
