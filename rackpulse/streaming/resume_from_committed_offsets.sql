WITH subscribed AS (
    SELECT *, CASE WHEN topic IN ('topic-cpu', 'topic-mem') THEN 'consumer-group-1'
                   WHEN topic IN ('topic-net', 'topic-disk') THEN 'consumer-group-2' END AS group_name
    FROM topic_messages
),
positions AS (
    SELECT group_name, topic, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS resumed_from
    FROM offset_commits GROUP BY ALL
)
SELECT topic, partition_no, offset_no, group_name, resumed_from, payload
FROM subscribed LEFT JOIN positions USING (group_name, topic, partition_no)
WHERE group_name IS NOT NULL AND coalesce(offset_no >= resumed_from, true)
