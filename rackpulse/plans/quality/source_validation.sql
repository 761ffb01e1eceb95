SELECT column_name,
       CASE WHEN coalesce(trim(cell, ' '), '') = '' THEN 'missing'
            WHEN column_name = 'ts' THEN
                CASE WHEN NOT regexp_full_match(cell, ' *\d\d?:\d\d?:\d\d? *') THEN 'malformed'
                     WHEN NOT regexp_full_match(cell, ' *([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d *') THEN 'out_of_range'
                     ELSE 'ok' END
            WHEN column_name = 'server_id' THEN
                if(lower(regexp_replace(cell, '[ \t\n\v\f\r]', '', 'g')) = cell, 'ok', 'untidy')
            WHEN regexp_full_match(cell, '(?i) *[+-]?(nan|inf|infinity) *') THEN 'non_finite'
            WHEN NOT regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 OR NOT coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false) THEN 'malformed'
            WHEN TRY_CAST(cell AS DOUBLE) < 0
                 OR column_name LIKE '%pct' AND TRY_CAST(cell AS DOUBLE) > 100 THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       count(*) AS cells
FROM server_metrics
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io))
GROUP BY ALL
