SELECT server_id, metric, sampled_at, sampled_at::DATE AS sample_date, reading, logged_at
FROM dated_readings
QUALIFY row_number() OVER (
    PARTITION BY server_id, metric, sampled_at ORDER BY logged_at DESC, partition_no DESC, offset_no DESC) = 1
