SELECT raw_id, count(*) AS row_count, server_id FROM cleaned WHERE origin = 'landed' AND feed = 'net' GROUP BY ALL
