SELECT server_id, sec, max(cpu_pct) AS cpu_pct, max(mem_pct) AS mem_pct, max(net_in) AS net_in, max(net_out) AS net_out,
       max(disk_io) AS disk_io, count(*)::INT AS topics_seen, max(logged_at) AS last_logged_at
FROM (SELECT * FROM logged WHERE feed IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY topic, server_id, sec
                                 ORDER BY logged_at DESC, partition_no DESC, offset_no DESC) = 1)
GROUP BY server_id, sec
