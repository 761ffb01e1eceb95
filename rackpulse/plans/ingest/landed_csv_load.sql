SELECT file_name, line_no, feed, ts_text AS ts, raw_id AS server_id, numbers[3] AS reading,
       if(feed = 'net', numbers[4], NULL) AS net_out,
       NOT well_formed OR cells[3] IS NOT NULL AND numbers[3] IS NULL
                       OR feed = 'net' AND cells[4] IS NOT NULL AND numbers[4] IS NULL AS malformed
FROM line_cells
