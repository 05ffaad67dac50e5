WITH assessed AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(num_pce, '[0-9]{14}') AND NOT regexp_full_match(num_pce, '0+'), false) THEN 'meter'
                WHEN coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                              try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')) IS NULL THEN 'start_date'
                WHEN coalesce(try_strptime(date_fin_consommation, '%d/%m/%Y %H:%M'),
                              try_strptime(date_fin_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')) IS NULL THEN 'end_date'
                WHEN abs(volume_brut) >= 1e8 OR abs(volume_converti) >= 1e8 OR abs(energie) >= 1e8 THEN 'measure'
           END AS reason
    FROM meter_readings
)
SELECT * FROM assessed WHERE reason IS NOT NULL
