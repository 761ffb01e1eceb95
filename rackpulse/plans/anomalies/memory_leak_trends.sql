SELECT server_id, bucket_start, count(*) AS readings, regr_slope(mem_pct, minutes) AS slope_per_min,
       regr_intercept(mem_pct, minutes) + 5 * slope_per_min AS fitted_end,
       greatest((78.31 - fitted_end) / slope_per_min, 0) AS minutes_to_limit
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
             (epoch_us(ts) - epoch_us(bucket_start)) / 6e7 AS minutes
      FROM landed WHERE mem_pct BETWEEN 0 AND 100)
GROUP BY server_id, bucket_start HAVING count(DISTINCT ts) >= 10 AND round(slope_per_min, 6) > 1
