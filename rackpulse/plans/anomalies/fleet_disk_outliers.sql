WITH peaks AS (
    SELECT sec // 60 AS minute_no, server_id, max(disk_io) AS peak_disk_io
    FROM landed WHERE disk_io IS NOT NULL GROUP BY ALL
),
centred AS (SELECT *, median(peak_disk_io) OVER (PARTITION BY minute_no) AS fleet_median FROM peaks)
SELECT *, greatest(median(abs(peak_disk_io - fleet_median)) OVER (PARTITION BY minute_no), 1) AS fleet_mad,
       (peak_disk_io - fleet_median) / fleet_mad AS score
FROM centred QUALIFY count(*) OVER (PARTITION BY minute_no) >= 5 AND round(score, 6) > 5
