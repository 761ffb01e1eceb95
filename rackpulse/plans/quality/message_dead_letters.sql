SELECT topic, partition_no, offset_no,
       CASE WHEN feed IS NULL THEN 'unknown_topic'
            WHEN failure IS NOT NULL THEN failure
            WHEN sec IS NULL THEN 'bad_time'
            WHEN coalesce(server_id, '') = '' THEN 'no_server'
            WHEN list_count([cpu_pct, mem_pct, net_in, net_out, disk_io]) < len(metrics) THEN 'bad_reading'
       END AS reason,
       payload
FROM cleaned WHERE origin = 'log' AND reason IS NOT NULL
