WITH cpu AS (SELECT server_id, ts, count(*) AS c FROM cpu_data WHERE server_id <> '' GROUP BY ALL),
mem AS (SELECT server_id, ts, count(*) AS m FROM mem_data WHERE server_id <> '' GROUP BY ALL)
SELECT server_id, coalesce(sum(c), 0)::BIGINT AS cpu_rows, coalesce(sum(m), 0)::BIGINT AS mem_rows,
       coalesce(sum(c * m), 0)::BIGINT AS pairs, count(*) FILTER (c * m > 1) AS multiplied_keys,
       coalesce(sum(c) FILTER (m IS NULL), 0)::BIGINT AS cpu_unpaired,
       coalesce(sum(m) FILTER (c IS NULL), 0)::BIGINT AS mem_unpaired
FROM cpu FULL JOIN mem USING (server_id, ts) GROUP BY ALL
