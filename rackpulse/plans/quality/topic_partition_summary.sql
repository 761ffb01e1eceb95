WITH steps AS (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1 AS skipped
    FROM topic_messages
)
SELECT topic, partition_no,
       CASE WHEN topic IN ('topic-cpu', 'topic-mem') THEN 'consumer-group-1'
            WHEN topic IN ('topic-net', 'topic-disk') THEN 'consumer-group-2' END AS group_name,
       count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM steps
GROUP BY topic, partition_no
