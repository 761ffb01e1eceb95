SELECT server_id, sec AS last_seen_sec, lead(sec) OVER (PARTITION BY server_id ORDER BY sec) AS back_sec,
       coalesce(back_sec, max(sec) OVER ()) - sec AS silent_sec
FROM (SELECT DISTINCT server_id, sec FROM samples) QUALIFY silent_sec > 30
