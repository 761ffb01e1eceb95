SELECT tier_sec, server_id, metric, sec // tier_sec * tier_sec AS bucket_start_sec, count(*) AS readings,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS avg_reading,
       last(reading ORDER BY sec, reading) AS last_reading
FROM (SELECT *, unnest([60, 300, 3600]) AS tier_sec FROM sample_readings) GROUP BY ALL
