SELECT server_id, window_start_sec, window_start_sec + 30 AS window_end_sec, count(*) AS net_rows,
       max(net_in) AS max_net_in, avg(net_in) AS avg_net_in, max(net_out) AS max_net_out, avg(net_out) AS avg_net_out
FROM windowed WHERE origin = 'landed' AND feed = 'net' GROUP BY ALL
