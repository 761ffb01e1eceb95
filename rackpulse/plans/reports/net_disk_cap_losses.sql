WITH numbered AS (
    SELECT server_id, alert, row_number() OVER (ORDER BY server_id, window_start_sec) > 14400 AS is_cut
    FROM net_disk_reports
    WHERE origin = 'landed' AND place > 2
)
SELECT server_id, count(*) AS report_rows, count(alert) AS alerts,
       count(*) FILTER (is_cut) AS rows_cut, count(alert) FILTER (is_cut) AS alerts_cut
FROM numbered
GROUP BY server_id
