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
), gaps AS (
    SELECT code, "timestamp", level,
           CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY code ORDER BY "timestamp") <= INTERVAL 60 SECOND
                THEN 0 ELSE 1 END AS starts_burst
    FROM parsed WHERE "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, sum(starts_burst) OVER (PARTITION BY code ORDER BY "timestamp", starts_burst DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM gaps
)
SELECT code, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS alerts,
       count(*) FILTER (WHERE upper(trim(level, ' ')) = 'CRITICAL') AS critical
FROM numbered GROUP BY code, burst
