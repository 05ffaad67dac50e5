WITH rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM alert_events
), split AS (
    SELECT topic, partition_no, msg_offset, msg_value, try(decode(msg_value)) AS line,
           [nullif(CASE WHEN length(trim(x, ' ')) >= 2
                         AND starts_with(trim(x, ' '), '"')
                         AND ends_with(trim(x, ' '), '"')
                    THEN replace(trim(substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2), ' '), '""', '"')
                    ELSE trim(x, ' ') END, '')
            FOR x IN regexp_extract_all(try(decode(msg_value)), '(?:^|,)((?:[^,"]|"[^"]*(?:"|$))*)', 1)] AS fields
    FROM rec
), assessed AS (
    SELECT topic, partition_no, msg_offset, line,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN coalesce(trim(line, ' ') = '', false) THEN 'empty'
                WHEN len(fields) < 4 THEN 'missing_fields'
                WHEN NOT coalesce(regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?'), false)
                     OR try_strptime(fields[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'bad_time'
                WHEN len(fields) > 4 THEN 'extra_fields'
           END AS reason
    FROM split
)
SELECT * FROM assessed WHERE reason IS NOT NULL
