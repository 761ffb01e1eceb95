WITH limits AS (SELECT (n // 50 + 50)::INT AS cpu_limit, (n % 50 + 50)::INT AS mem_limit FROM range(2500) numbers(n)),
judged AS (SELECT avg_cpu, avg_mem FROM cpu_mem_reports WHERE origin = 'landed' AND avg_cpu + avg_mem IS NOT NULL)
SELECT cpu_limit, mem_limit, count(*) FILTER (avg_cpu > cpu_limit AND avg_mem > mem_limit) AS both_alerts,
       count(*) FILTER (avg_mem <= mem_limit) AS cpu_alerts, count(*) FILTER (avg_cpu <= cpu_limit) AS mem_alerts
FROM limits LEFT JOIN judged ON avg_cpu > cpu_limit OR avg_mem > mem_limit GROUP BY cpu_limit, mem_limit
