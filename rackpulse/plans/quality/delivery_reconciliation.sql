WITH per_second AS (
    SELECT server_id, feed, sec, sum(sent) AS sent, sum(1 - sent) AS arrived
    FROM (SELECT server_id, unnest(['cpu', 'mem', 'net', 'disk']) AS feed, sec, 1 AS sent FROM samples
          UNION ALL SELECT server_id, feed, sec, 0 FROM landed)
    GROUP BY ALL
)
SELECT server_id, feed, sum(sent)::BIGINT AS source_rows, sum(arrived)::BIGINT AS landed_rows,
       sum(greatest(sent - arrived, 0))::BIGINT AS lost, sum(greatest(arrived - sent, 0))::BIGINT AS surplus
FROM per_second GROUP BY ALL
