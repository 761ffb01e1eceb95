SELECT *, messages / sum(messages) OVER (PARTITION BY topic, minute_start) AS topic_share
FROM (SELECT topic, partition_no, date_trunc('minute', logged_at) AS minute_start, count(*) AS messages,
             sum(strlen(coalesce(payload, '')))::BIGINT AS payload_bytes,
             max(strlen(coalesce(payload, ''))) AS max_payload_bytes
      FROM topic_messages GROUP BY ALL)
