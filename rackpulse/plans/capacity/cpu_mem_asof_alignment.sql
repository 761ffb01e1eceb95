WITH cpu AS (SELECT server_id, ts, cpu_pct FROM landed WHERE cpu_pct IS NOT NULL),
mem AS (SELECT server_id, ts, max(mem_pct) AS mem_pct FROM landed WHERE mem_pct IS NOT NULL GROUP BY ALL)
SELECT cpu.*, if(mem.ts >= cpu.ts - INTERVAL 30 SECOND, mem.ts, NULL) AS mem_ts,
       if(mem.ts >= cpu.ts - INTERVAL 30 SECOND, mem.mem_pct, NULL) AS mem_pct
FROM cpu ASOF LEFT JOIN mem ON cpu.server_id = mem.server_id AND cpu.ts >= mem.ts
