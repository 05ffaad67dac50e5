SELECT * REPLACE (try_cast(trim(num_pce) AS BIGINT) AS num_pce)
FROM meter_readings
WHERE regexp_full_match(trim(num_pce), '[+-]?[0-9]+') AND try_cast(trim(num_pce) AS BIGINT) >= 0
