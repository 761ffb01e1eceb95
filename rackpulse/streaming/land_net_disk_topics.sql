SELECT feed, nullif(ts_text, '') AS ts, nullif(raw_id, '') AS server_id, net_in, net_out, disk_io
FROM cleaned WHERE origin = 'log' AND feed IN ('net', 'disk') AND failure IS NULL
