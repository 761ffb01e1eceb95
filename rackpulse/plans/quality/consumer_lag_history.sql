WITH commits AS (
    SELECT group_name, topic, partition_no, committed_at, max(next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
),
ends AS (
    SELECT *, (SELECT max(offset_no) + 1 FROM topic_messages m
               WHERE m.topic = c.topic AND m.partition_no = c.partition_no
                 AND m.logged_at <= c.committed_at) AS end_offset
    FROM commits c
)
SELECT *, if(end_offset IS NULL, NULL, greatest(end_offset - next_offset, 0)) AS lag_offsets,
       coalesce(next_offset < lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no
                                                     ORDER BY committed_at), false) AS rewound
FROM ends
