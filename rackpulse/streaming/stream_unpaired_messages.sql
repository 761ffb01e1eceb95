WITH used AS (
    SELECT topic, partition_no, offset_no, ts_text AS ts, raw_id AS server_id, logged_at
    FROM payload_cells WHERE feed IN ('cpu', 'mem') AND ts_text IS NOT NULL AND raw_id IS NOT NULL
)
SELECT * FROM used own
WHERE NOT EXISTS (SELECT 1 FROM used other
                  WHERE other.topic <> own.topic AND other.ts = own.ts AND other.server_id = own.server_id
                    AND abs(epoch_us(other.logged_at) - epoch_us(own.logged_at)) <= 20000000)
