SELECT server_id, sec,
       avg(DISTINCT cpu_pct) AS cpu_pct, avg(DISTINCT mem_pct) AS mem_pct, avg(DISTINCT net_in) AS net_in,
       avg(DISTINCT net_out) AS net_out, avg(DISTINCT disk_io) AS disk_io, count(DISTINCT feed)::INT AS feeds,
       greatest(count(DISTINCT cpu_pct), count(DISTINCT mem_pct), count(DISTINCT net_in), count(DISTINCT net_out),
                count(DISTINCT disk_io)) > 1 AS conflicting
FROM landed GROUP BY server_id, sec
