WITH stored AS (SELECT server_id, sec, max(disk_io) AS previous FROM landed WHERE disk_io IS NOT NULL GROUP BY ALL),
latest AS (
    SELECT server_id, sec, last(disk_io ORDER BY logged_at, partition_no, offset_no) AS sent
    FROM logged WHERE disk_io IS NOT NULL GROUP BY ALL
)
SELECT server_id, sec, coalesce(sent, previous) AS disk_io, previous AS previous_disk_io,
       CASE WHEN sent IS NULL THEN 'kept' WHEN previous IS NULL THEN 'inserted'
            WHEN sent = previous THEN 'confirmed' ELSE 'updated' END AS outcome
FROM stored FULL JOIN latest USING (server_id, sec)
