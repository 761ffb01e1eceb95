SELECT destination AS topic, nullif(ts_text, '') AS ts, nullif(raw_id, '') AS server_id,
       if(destination = 'topic-cpu', cpu_pct, NULL) AS cpu_pct, if(destination = 'topic-mem', mem_pct, NULL) AS mem_pct,
       if(destination = 'topic-net', net_in, NULL) AS net_in, if(destination = 'topic-net', net_out, NULL) AS net_out,
       if(destination = 'topic-disk', disk_io, NULL) AS disk_io
FROM (SELECT *, unnest(['topic-cpu', 'topic-mem', 'topic-net', 'topic-disk']) AS destination
      FROM cleaned WHERE origin = 'source' AND sendable)
