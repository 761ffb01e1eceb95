WITH accepted AS (
    SELECT server_id, sec, net_in, net_in > 5534.73 AS flooded FROM logged WHERE net_in IS NOT NULL
    QUALIFY sec > coalesce(max(sec) OVER (PARTITION BY server_id ORDER BY logged_at, partition_no, offset_no
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
)
SELECT server_id, sec, if(flooded, 'raised', 'cleared') AS transition, net_in
FROM accepted QUALIFY flooded <> lag(flooded, 1, false) OVER (PARTITION BY server_id ORDER BY sec)
