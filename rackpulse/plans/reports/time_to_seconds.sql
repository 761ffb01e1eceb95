SELECT raw_id AS server_id, ts_text AS ts, sec FROM cleaned WHERE origin = 'landed' AND feed = 'net'
