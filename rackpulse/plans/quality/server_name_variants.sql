SELECT *, count(*) OVER (PARTITION BY clean_id) AS spellings,
       row_number() OVER (PARTITION BY clean_id ORDER BY row_count DESC, raw_id) = 1 AS is_main
FROM (SELECT raw_id, server_id AS clean_id, count(*) AS row_count
      FROM cleaned WHERE origin = 'landed' AND raw_id IS NOT NULL GROUP BY ALL)
QUALIFY spellings > 1
