SELECT num_pce,
       coalesce(regexp_full_match(num_pce, '[0-9]{14}') AND NOT regexp_full_match(num_pce, '0+'), false) AS valid,
       count(*) AS row_count
FROM meter_readings GROUP BY num_pce
