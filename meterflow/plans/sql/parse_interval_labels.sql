WITH labels AS (
    SELECT *, regexp_full_match(interval_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AS shaped
    FROM volume_store
), times AS (
    SELECT *,
           CASE WHEN shaped THEN try_strptime(substr(interval_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s,
           CASE WHEN shaped THEN try_strptime(substr(interval_timestamp, 23, 19), '%Y-%m-%d %H:%M:%S') END AS e
    FROM labels
)
SELECT id,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS window_start,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS window_end,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN CAST(epoch(e) - epoch(s) AS BIGINT) END AS seconds,
       pce,
       CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume
FROM times
