SELECT feed, ts AS sampled_at, nullif(ts_text, '') AS ts_text, nullif(raw_id, '') AS server_id,
       CASE WHEN sec IS NULL THEN 'bad_time'
            WHEN coalesce(raw_id, '') = '' THEN 'no_server'
            WHEN ts IS NOT NULL AND count(DISTINCT feed) OVER (PARTITION BY ts, raw_id) = 1 THEN 'no_partner'
       END AS reason
FROM cleaned WHERE origin = 'landed'
QUALIFY reason IS NOT NULL
