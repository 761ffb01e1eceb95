SELECT server_id, count(*) AS buckets, list(mean_in ORDER BY mean_in)[(95 * count(*) + 99) // 100] AS p95_in,
       list(mean_out ORDER BY mean_out)[(95 * count(*) + 99) // 100] AS p95_out, greatest(p95_in, p95_out) AS p95_link
FROM (SELECT server_id, avg(net_in) AS mean_in, avg(net_out) AS mean_out
      FROM landed WHERE net_in IS NOT NULL AND net_out IS NOT NULL GROUP BY server_id, sec // 300)
GROUP BY server_id
