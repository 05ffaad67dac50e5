WITH rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) topic, partition_no, msg_offset, msg_time FROM reading_events
), led AS (
    SELECT *, max(msg_time) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_time
    FROM rec
)
SELECT topic, partition_no, msg_offset, msg_time,
       CAST(floor((epoch_us(lead_time) - epoch_us(msg_time)) / 1000) AS BIGINT) AS behind_ms
FROM led WHERE epoch_us(lead_time) - epoch_us(msg_time) > 5000000
