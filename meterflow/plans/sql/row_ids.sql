SELECT num_pce, md5(num_pce) AS row_id FROM meter_state
