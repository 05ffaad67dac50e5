WITH newest AS (
    SELECT id, interval_timestamp, pce, CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume
    FROM volume_store
    QUALIFY row_number() OVER (PARTITION BY interval_timestamp, pce ORDER BY id DESC) = 1
), times AS (
    SELECT *,
           CASE WHEN regexp_full_match(interval_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(interval_timestamp, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s,
           CASE WHEN regexp_full_match(interval_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} - \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(interval_timestamp, 23, 19), '%Y-%m-%d %H:%M:%S') END AS e
    FROM newest
)
SELECT CAST(s AS DATE) AS day_utc, pce, count(*) AS windows, sum(total_volume) FILTER (WHERE NOT isnan(total_volume)) AS total_volume
FROM times WHERE pce IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL GROUP BY ALL
