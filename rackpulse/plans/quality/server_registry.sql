SELECT server_id, min(sec) AS first_sec, max(sec) AS last_sec,
       count(*) FILTER (feed = 'cpu') AS cpu_rows, count(*) FILTER (feed = 'mem') AS mem_rows,
       count(*) FILTER (feed = 'net') AS net_rows, count(*) FILTER (feed = 'disk') AS disk_rows
FROM landed GROUP BY ALL
