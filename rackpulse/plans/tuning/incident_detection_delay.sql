WITH breaches AS (
    SELECT DISTINCT server_id, if(feed = 'net', 'flood', 'disk_thrash') AS cause, sec
    FROM landed WHERE net_in > 5534.73 OR disk_io > 1737.83
)
SELECT incident_id, i.server_id, i.cause, count(sec) AS breach_seconds, min(sec) // 10 * 10 + 10 AS alert_sec,
       alert_sec - start_sec AS delay_sec
FROM incidents i
LEFT JOIN breaches b ON b.server_id = i.server_id AND b.cause = i.cause AND sec >= start_sec AND sec < end_sec
WHERE i.cause IN ('flood', 'disk_thrash') GROUP BY incident_id, i.server_id, i.cause, start_sec
