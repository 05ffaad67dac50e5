SELECT id, interval_timestamp, pce, CASE WHEN isnan(total_volume) THEN NULL ELSE total_volume END AS total_volume
FROM volume_store
QUALIFY row_number() OVER (PARTITION BY interval_timestamp, pce ORDER BY id DESC) = 1
