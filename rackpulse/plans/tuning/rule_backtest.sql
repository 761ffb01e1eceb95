WITH placed AS (
    SELECT *, unnest(range(sec // slide_sec * slide_sec, sec - window_sec, -slide_sec)) AS window_start_sec
    FROM (SELECT * FROM alert_rules WHERE statistic IN ('avg', 'max') AND window_sec > 0 AND slide_sec > 0)
    JOIN sample_readings ON metric IN (metric_a, metric_b)
),
judged AS (
    SELECT rule_id, server_id,
           round(if(statistic = 'avg', avg(reading) FILTER (metric = metric_a),
                                       max(reading) FILTER (metric = metric_a)), 6) > limit_a AS a,
           round(if(statistic = 'avg', avg(reading) FILTER (metric = metric_b),
                                       max(reading) FILTER (metric = metric_b)), 6) > limit_b AS b
    FROM placed GROUP BY rule_id, statistic, limit_a, limit_b, server_id, window_start_sec
)
SELECT rule_id, server_id, count(*) AS window_count, count(*) FILTER (a AND b) AS both_above,
       count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (b AND NOT a) AS only_b
FROM judged WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
