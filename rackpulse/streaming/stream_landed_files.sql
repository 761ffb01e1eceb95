SELECT feed, server_id, sec // 60 AS minute_no, count(*) AS readings, avg(numbers[3]) AS avg_reading,
       max(numbers[3]) AS max_reading
FROM usable WHERE origin = 'lines' AND well_formed AND numbers[3] IS NOT NULL GROUP BY ALL
