WITH on_time AS (SELECT * FROM logged WHERE net_in IS NOT NULL AND delay_us BETWEEN -5000000 AND 20000000)
SELECT server_id, window_start_sec, count(*) AS messages, max(net_in) AS max_net_in, avg(net_in) AS avg_net_in
FROM (SELECT *, sec // 10 * 10 - unnest([0, 10, 20]) AS window_start_sec FROM on_time)
WHERE window_start_sec + 55 <= (SELECT max(sec) FROM on_time) GROUP BY ALL
