SELECT topic, server_id, messages, early, late, delays[(messages + 1) // 2] AS median_delay,
       delays[(99 * messages + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM (SELECT topic, server_id, count(*) AS messages, count(*) FILTER (delay_us < 0) AS early,
             count(*) FILTER (delay_us > 20000000) AS late, list(delay_us / 1e6 ORDER BY delay_us) AS delays
      FROM logged GROUP BY ALL)
