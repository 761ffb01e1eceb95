WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS sample_no, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io
    FROM cleaned WHERE origin = 'source' AND server_id IS NOT NULL
),
cells AS (FROM numbered UNPIVOT INCLUDE NULLS (reading FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io)))
SELECT server_id, a.metric AS metric_a, b.metric AS metric_b, count(a.reading + b.reading) AS samples,
       CASE WHEN count(a.reading + b.reading) >= 3 AND count(DISTINCT a.reading) FILTER (b.reading IS NOT NULL) > 1
                 AND count(DISTINCT b.reading) FILTER (a.reading IS NOT NULL) > 1
            THEN corr(a.reading, b.reading) END AS correlation
FROM cells a JOIN cells b USING (server_id, sample_no) WHERE a.metric < b.metric GROUP BY ALL
