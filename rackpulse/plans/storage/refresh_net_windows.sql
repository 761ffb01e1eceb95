SELECT server_id, window_start_sec, max(net_in) FILTER (origin = 'landed') AS old_max, max(net_in) AS new_max,
       new_max > 5534.73 AND coalesce(old_max <= 5534.73, true) AS newly_above
FROM windowed WHERE origin IN ('landed', 'log') AND net_in IS NOT NULL
GROUP BY server_id, window_start_sec HAVING new_max IS DISTINCT FROM old_max
