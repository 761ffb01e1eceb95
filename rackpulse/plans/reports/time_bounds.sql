SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM pairs WHERE origin = 'landed'
