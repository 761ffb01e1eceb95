SELECT server_id, metric, sec, reading, logged_at
FROM (UNPIVOT logged ON cpu_pct, mem_pct, net_in, net_out, disk_io INTO NAME metric VALUE reading)
QUALIFY row_number() OVER (PARTITION BY server_id, metric
                           ORDER BY sec DESC, logged_at DESC, partition_no DESC, offset_no DESC) = 1
