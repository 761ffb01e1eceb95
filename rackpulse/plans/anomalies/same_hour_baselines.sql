WITH hours AS (
    SELECT server_id, metric, date_trunc('hour', sampled_at) AS hour_start, avg(reading) AS avg_reading
    FROM dated_readings GROUP BY ALL
)
SELECT own.*, count(earlier.avg_reading) AS history_days,
       CASE WHEN history_days >= 2 THEN median(earlier.avg_reading) END AS baseline,
       CASE WHEN baseline > 0 THEN own.avg_reading / baseline END AS ratio
FROM hours own LEFT JOIN hours earlier
    ON earlier.server_id = own.server_id AND earlier.metric = own.metric
    AND date_diff('hour', earlier.hour_start, own.hour_start) IN (24, 48, 72, 96, 120, 144, 168)
GROUP BY own.server_id, own.metric, own.hour_start, own.avg_reading
