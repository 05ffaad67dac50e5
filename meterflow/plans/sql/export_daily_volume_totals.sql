WITH rows AS (
    SELECT num_pce AS pce,
           time_bucket(INTERVAL 1 DAY, coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                                                try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP),
                       TIMESTAMP '1970-01-01') AS day,
           volume_brut + volume_converti AS value
    FROM meter_readings
)
SELECT strftime(day, '%Y-%m-%d %H:%M:%S') || ' - ' || strftime(day + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS interval_timestamp,
       pce, sum(value) AS total_volume
FROM rows WHERE pce IS NOT NULL AND day IS NOT NULL GROUP BY day, pce
