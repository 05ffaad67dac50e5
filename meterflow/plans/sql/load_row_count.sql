SELECT count(DISTINCT num_pce) FILTER (WHERE num_pce <> '') AS row_count,
       count(*) FILTER (WHERE num_pce IS NULL OR num_pce = '') AS set_aside
FROM meter_readings
