-- The archive's tables in cleaned form. Each query's own .sql file continues from these names.
-- Rounding goes through text and DECIMAL, which rounds half up on the digits that a number prints as.
WITH
-- The source's metric cells as numbers, and whether the producer would send the row.
source_cells AS (
    SELECT ts AS ts_text, server_id AS raw_id,
           CASE WHEN regexp_full_match(COLUMNS('_pct$|^net_|_io$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(COLUMNS('_pct$|^net_|_io$'), ' ') AS DOUBLE) END,
           coalesce(list_bool_and(list_transform(
               [cpu_pct, mem_pct, net_in, net_out, disk_io],
               lambda cell: regexp_full_match(
                   coalesce(cell, ''),
                   '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'))), false) AS sendable
    FROM server_metrics
),
-- The log, in three steps: the payload if it is an object, its cells as text, and those as numbers.
payloads AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM topic_messages
),
payload_cells AS (
    SELECT *, object ->> 'ts' AS ts_text, object ->> 'server_id' AS raw_id,
           CASE WHEN topic IN ('topic-cpu', 'topic-mem', 'topic-net', 'topic-disk') THEN topic[7:] END AS feed,
           CASE topic WHEN 'topic-cpu' THEN ['cpu_pct'] WHEN 'topic-mem' THEN ['mem_pct']
                      WHEN 'topic-net' THEN ['net_in', 'net_out'] WHEN 'topic-disk' THEN ['disk_io'] END AS metrics,
           CASE topic WHEN 'topic-cpu' THEN object ->> 'cpu_pct' END AS cpu_pct,
           CASE topic WHEN 'topic-mem' THEN object ->> 'mem_pct' END AS mem_pct,
           CASE topic WHEN 'topic-net' THEN object ->> 'net_in' END AS net_in,
           CASE topic WHEN 'topic-net' THEN object ->> 'net_out' END AS net_out,
           CASE topic WHEN 'topic-disk' THEN object ->> 'disk_io' END AS disk_io
    FROM payloads
),
message_cells AS (
    SELECT * EXCLUDE (cpu_pct, mem_pct, net_in, net_out, disk_io),
           CASE WHEN regexp_full_match(COLUMNS('_pct$|^net_|_io$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(COLUMNS('_pct$|^net_|_io$'), ' ') AS DOUBLE) END,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                WHEN object IS NULL THEN 'not_object'
                WHEN NOT list_has_all(json_keys(object), ['ts', 'server_id'] || metrics) THEN 'missing_key'
           END AS failure
    FROM payload_cells
),
-- The landed lines, cut into cells at the commas outside quotes.
split_lines AS (
    SELECT *, list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(CASE WHEN regexp_full_match(cell, '"([^"]|"")*"')
                                        THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS cells
    FROM landed_lines
    WHERE feed IN ('cpu', 'mem', 'net', 'disk') AND line_text <> ''
),
line_cells AS (
    SELECT *, cells[1] AS ts_text, cells[2] AS raw_id, len(cells) = if(feed = 'net', 4, 3) AS well_formed,
           list_transform(cells, lambda cell:
               CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END) AS numbers
    FROM split_lines
),
-- All of the above and the landed tables under an `origin`, so that names and times are cleaned in one place.
every_row AS NOT MATERIALIZED (
    SELECT 'source' AS origin, * FROM source_cells
    UNION ALL BY NAME SELECT 'log' AS origin, * FROM message_cells
    UNION ALL BY NAME SELECT 'lines' AS origin, * FROM line_cells
    UNION ALL BY NAME SELECT 'landed' AS origin, 'cpu' AS feed, ts, server_id AS raw_id, cpu_pct FROM cpu_data
    UNION ALL BY NAME SELECT 'landed' AS origin, 'mem' AS feed, ts, server_id AS raw_id, mem_pct FROM mem_data
    UNION ALL BY NAME SELECT 'landed' AS origin, 'net' AS feed, ts AS ts_text, server_id AS raw_id,
                             net_in, net_out FROM net_data
    UNION ALL BY NAME SELECT 'landed' AS origin, 'disk' AS feed, ts AS ts_text, server_id AS raw_id,
                             disk_io FROM disk_data
),
cleaned AS NOT MATERIALIZED (
    SELECT * EXCLUDE (cpu_pct, mem_pct, net_in, net_out, disk_io),
           CASE WHEN isfinite(COLUMNS('_pct$|^net_|_io$')) THEN COLUMNS('_pct$|^net_|_io$') END,
           lower(regexp_replace(raw_id, '[ \t\n\v\f\r]', '', 'g')) AS server_id,
           CASE WHEN regexp_full_match(ts_text, ' *\d\d?:\d\d?:\d\d? *')
                THEN string_split(ts_text, ':')::BIGINT[] END AS hms,
           coalesce(hms[1] * 3600 + hms[2] * 60 + hms[3], hour(ts) * 3600 + minute(ts) * 60 + second(ts)) AS sec,
           hms[1] < 24 AND hms[2] < 60 AND hms[3] < 60 AS within_day
    FROM every_row
),
-- The rows with a server and a time, and from there on the same rows per origin.
usable AS NOT MATERIALIZED (SELECT * FROM cleaned WHERE server_id IS NOT NULL AND sec IS NOT NULL),
samples AS (SELECT server_id, sec, cpu_pct, mem_pct, net_in, net_out, disk_io FROM usable WHERE origin = 'source'),
sample_readings AS (UNPIVOT samples ON cpu_pct, mem_pct, net_in, net_out, disk_io INTO NAME metric VALUE reading),
landed AS (
    SELECT feed, server_id, ts, sec, cpu_pct, mem_pct, net_in, net_out, disk_io FROM usable WHERE origin = 'landed'
),
logged AS (
    SELECT *, ((epoch_us(logged_at) - sec * 1000000 + 43200000000) % 86400000000 - 43200000000) AS delay_us
    FROM usable WHERE origin = 'log'
),
-- The log of several days, one row per reading, each at the instant that lies nearest its arrival.
dated_readings AS (
    SELECT *, lower(regexp_replace(object ->> 'server_id', '[ \t\n\v\f\r]', '', 'g')) AS server_id,
           TRY_CAST(string_split(object ->> 'ts', ':') AS BIGINT[]) AS hms,
           to_seconds(hms[1] * 3600 + hms[2] * 60 + hms[3]) AS clock,
           date_trunc('day', logged_at - clock + INTERVAL 12 HOUR) + clock AS sampled_at,
           TRY_CAST(object ->> metric AS DOUBLE) AS reading
    FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
          FROM multiday_messages)
    JOIN (VALUES ('topic-cpu', 'cpu_pct'), ('topic-mem', 'mem_pct'), ('topic-net', 'net_in'), ('topic-net', 'net_out'),
                 ('topic-disk', 'disk_io')) owned(topic, metric) USING (topic)
    WHERE server_id IS NOT NULL AND regexp_full_match(object ->> 'ts', ' *\d\d?:\d\d?:\d\d? *') AND isfinite(reading)
),
incidents AS (
    SELECT * REPLACE (lower(regexp_replace(server_id, '[ \t\n\v\f\r]', '', 'g')) AS server_id)
    FROM incident_reports WHERE server_id IS NOT NULL AND end_sec > start_sec
),
-- Every usable row once for each of its three windows.
windowed AS NOT MATERIALIZED (SELECT *, sec // 10 * 10 - unnest([0, 10, 20]) AS window_start_sec FROM usable),
net_disk_windows AS (
    SELECT server_id, window_start_sec, max(net_in) AS max_net_in, max(disk_io) AS max_disk_io,
           count(DISTINCT feed) = 2 AS two_sided,
           row_number() OVER (PARTITION BY server_id, two_sided ORDER BY window_start_sec) AS place
    FROM windowed WHERE origin = 'landed' AND feed IN ('net', 'disk')
    GROUP BY server_id, window_start_sec
),
-- The reports leave out an empty name before cleaning; every sendable source row has both feeds.
net_disk_reports AS (
    SELECT origin, server_id, window_start_sec, max(net_in) AS exact_net_in, max(disk_io) AS exact_disk_io,
           row_number() OVER (PARTITION BY origin, server_id ORDER BY window_start_sec) AS place,
           list_transform([window_start_sec, window_start_sec + 30],
                          lambda s: printf('%02d:%02d:%02d', s // 3600, s % 3600 // 60, s % 60)) AS clocks,
           round(max(net_in)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_net_in,
           round(max(disk_io)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_disk_io,
           CASE WHEN exact_net_in > 5534.73 AND exact_disk_io > 1737.83 THEN 'Network flood + Disk thrash suspected'
                WHEN exact_net_in > 5534.73 AND exact_disk_io IS NOT NULL THEN 'Possible DDoS'
                WHEN exact_net_in IS NOT NULL AND exact_disk_io > 1737.83 THEN 'Disk thrash suspected' END AS alert
    FROM windowed
    WHERE raw_id <> '' AND (origin = 'source' AND sendable OR origin = 'landed' AND feed IN ('net', 'disk'))
    GROUP BY origin, server_id, window_start_sec
    HAVING origin = 'source' OR count(DISTINCT feed) = 2
),
-- The CPU and memory report the plain way: round, form every pair, average, and join to a full grid.
percentages AS (
    SELECT origin, feed, raw_id AS server_id, coalesce(ts, make_timestamp(sec * 1000000)) AS ts,
           round(TRY_CAST(COLUMNS('_pct$') AS FLOAT)::DOUBLE::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR::FLOAT::DOUBLE
    FROM usable
    WHERE raw_id <> '' AND coalesce(within_day, true) AND origin <> 'lines' AND (sendable OR feed IN ('cpu', 'mem'))
),
pairs AS (
    SELECT origin, server_id, ts, cpu.cpu_pct, mem.mem_pct
    FROM percentages cpu JOIN percentages mem USING (origin, server_id, ts)
    WHERE origin = 'source' OR cpu.feed = 'cpu' AND mem.feed = 'mem'
),
pair_windows AS (
    SELECT origin, server_id, window_start,
           round(avg(cpu_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_cpu,
           round(avg(mem_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_mem,
           CASE WHEN avg_cpu > 81.73 AND avg_mem > 78.31 THEN 'High CPU + Memory stress'
                WHEN avg_cpu > 81.73 AND avg_mem IS NOT NULL THEN 'CPU spike suspected'
                WHEN avg_cpu IS NOT NULL AND avg_mem > 78.31 THEN 'Memory saturation suspected' END AS alert
    FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(unnest([0, 10, 20])) AS window_start FROM pairs)
    GROUP BY origin, server_id, window_start
),
cpu_mem_reports AS (
    SELECT *, window_start + INTERVAL 30 SECOND AS window_end, pair_windows.server_id IS NOT NULL AS filled
    FROM (SELECT DISTINCT origin, server_id FROM pairs)
    JOIN (SELECT origin,
                 unnest(generate_series(time_bucket(INTERVAL 10 SECOND, min(ts)), max(ts),
                                        INTERVAL 10 SECOND)) AS window_start
          FROM pairs GROUP BY origin) USING (origin)
    LEFT JOIN pair_windows USING (origin, server_id, window_start)
),
-- Window means of the CPU alone, under clean names and without pairing.
cpu_loads AS (
    SELECT server_id, window_start, round(avg(cpu_pct)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS cpu_load
    FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(unnest([0, 10, 20])) AS window_start FROM landed)
    WHERE cpu_pct IS NOT NULL
    GROUP BY server_id, window_start
),
-- The seconds above the traffic limit, and those among them that follow 30 quiet seconds.
flooded_seconds AS (SELECT DISTINCT server_id, sec FROM landed WHERE net_in > 5534.73),
onsets AS (
    SELECT * FROM flooded_seconds own
    WHERE NOT EXISTS (SELECT 1 FROM flooded_seconds earlier
                      WHERE earlier.server_id = own.server_id AND earlier.sec BETWEEN own.sec - 30 AND own.sec - 1)
)
