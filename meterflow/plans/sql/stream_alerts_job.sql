WITH rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM alert_events
), split AS (
    SELECT *, [nullif(CASE WHEN length(trim(x, ' ')) >= 2
                            AND starts_with(trim(x, ' '), '"')
                            AND ends_with(trim(x, ' '), '"')
                       THEN replace(trim(substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2), ' '), '""', '"')
                       ELSE trim(x, ' ') END, '')
               FOR x IN regexp_extract_all(try(decode(msg_value)), '(?:^|,)((?:[^,"]|"[^"]*(?:"|$))*)', 1)] AS fields
    FROM rec
), parsed AS (
    SELECT topic, partition_no, msg_offset, msg_time, msg_key,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_strptime(fields[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS "timestamp",
           fields[2] AS level, fields[3] AS code, fields[4] AS message
    FROM split
), counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, "timestamp", TIMESTAMP '1970-01-01') AS window_start, code, count(*) AS count
    FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY ALL
), closed AS (
    SELECT window_start, code, count,
           CAST(epoch_us(window_start) AS VARCHAR) || ',' || coalesce(code, 'null') || ',' || CAST(count AS VARCHAR) AS value
    FROM counts
    WHERE count > 2
      AND window_start + INTERVAL 10 SECOND <= (SELECT max("timestamp") FROM parsed) - INTERVAL 10 SECOND
)
SELECT 'critical' AS route,
       coalesce(CAST(epoch_us("timestamp") AS VARCHAR), 'null') || ',' || coalesce(code, 'null') || ',' || coalesce(message, 'null') AS value
FROM parsed WHERE upper(trim(level, ' ')) = 'CRITICAL'
UNION ALL
SELECT 'high_volume' AS route, value FROM closed
