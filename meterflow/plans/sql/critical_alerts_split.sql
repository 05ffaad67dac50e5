WITH rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM alert_events
), pieces AS (
    SELECT topic, partition_no, msg_offset,
           string_split(replace(try(decode(msg_value)), '"', ''), ',') AS p
    FROM rec
), parsed AS (
    SELECT topic, partition_no, msg_offset,
           CASE WHEN regexp_full_match(trim(p[1], ' '), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_strptime(trim(p[1], ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS "timestamp",
           p[2] AS level, p[3] AS code, p[4] AS message
    FROM pieces
)
SELECT topic, partition_no, msg_offset,
       coalesce(CAST(epoch_us("timestamp") AS VARCHAR), 'null') || ',' || coalesce(code, 'null') || ',' || coalesce(message, 'null') AS value
FROM parsed WHERE upper(trim(level, ' ')) = 'CRITICAL'
