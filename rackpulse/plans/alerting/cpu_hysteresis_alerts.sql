WITH candidates AS (
    SELECT server_id, window_start,
           (SELECT min(later.window_start) FROM cpu_loads later
            WHERE later.server_id = own.server_id AND later.window_start > own.window_start
              AND later.cpu_load <= 70) AS cleared
    FROM cpu_loads own
    WHERE 3 = (SELECT count(*) FROM cpu_loads near
               WHERE near.server_id = own.server_id AND near.cpu_load > 81.73
                 AND near.window_start BETWEEN own.window_start - INTERVAL 20 SECOND AND own.window_start)
),
alerts AS (SELECT server_id, min(window_start) AS raised, cleared FROM candidates GROUP BY ALL)
SELECT server_id, raised + INTERVAL 30 SECOND AS raised_at, cleared + INTERVAL 30 SECOND AS cleared_at,
       max(cpu_load) AS peak_cpu
FROM alerts JOIN cpu_loads USING (server_id)
WHERE window_start BETWEEN raised AND coalesce(cleared, 'infinity') GROUP BY ALL
