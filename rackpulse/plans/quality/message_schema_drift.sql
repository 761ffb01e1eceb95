WITH members AS (
    SELECT topic, metrics, logged_at, member.key AS field_name,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                            WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END AS json_type
    FROM payload_cells, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no, member.key ORDER BY member.id DESC) = 1
)
SELECT topic, field_name, json_type, count(*) AS messages, min(logged_at) AS first_logged_at,
       bool_or(metrics IS NOT NULL AND (field_name IN ('ts', 'server_id') AND json_type = 'string'
                                        OR list_contains(metrics, field_name) AND json_type = 'number')) AS expected
FROM members GROUP BY ALL
