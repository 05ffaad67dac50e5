WITH n AS (
    SELECT num_pce, arf_type_releve,
           coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                    try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP) AS date_debut_consommation,
           coalesce(try_strptime(date_fin_consommation, '%d/%m/%Y %H:%M'),
                    try_strptime(date_fin_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP) AS date_fin_consommation,
           try_cast(CAST(volume_brut AS VARCHAR) AS DECIMAL(10, 2)) AS volume_brut,
           try_cast(CAST(volume_converti AS VARCHAR) AS DECIMAL(10, 2)) AS volume_converti,
           try_cast(CAST(energie AS VARCHAR) AS DECIMAL(10, 2)) AS energie,
           try_strptime(date_derniere_modif_mesure, '%Y-%m-%dT%H:%M:%S.%g%z') AS revision
    FROM meter_readings WHERE num_pce <> ''
), load AS (
    SELECT * EXCLUDE (revision) FROM n
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY date_debut_consommation DESC NULLS LAST, revision DESC NULLS LAST,
             arf_type_releve DESC NULLS LAST, date_fin_consommation DESC NULLS LAST,
             volume_brut DESC NULLS LAST, volume_converti DESC NULLS LAST, energie DESC NULLS LAST) = 1
), rows AS (
    SELECT num_pce, CAST(arf_type_releve AS VARCHAR) AS arf_type_releve, date_debut_consommation, date_fin_consommation,
           CAST(volume_brut AS DOUBLE) AS volume_brut, CAST(volume_converti AS DOUBLE) AS volume_converti, CAST(energie AS DOUBLE) AS energie
    FROM load
)
SELECT coalesce(r.num_pce, t.num_pce) AS num_pce,
       CASE WHEN t.num_pce IS NULL THEN 'insert'
            WHEN r.num_pce IS NULL THEN 'absent'
            WHEN r.arf_type_releve IS NOT DISTINCT FROM t.arf_type_releve
             AND r.date_debut_consommation IS NOT DISTINCT FROM t.date_debut_consommation
             AND r.date_fin_consommation IS NOT DISTINCT FROM t.date_fin_consommation
             AND r.volume_brut IS NOT DISTINCT FROM t.volume_brut
             AND r.volume_converti IS NOT DISTINCT FROM t.volume_converti
             AND r.energie IS NOT DISTINCT FROM t.energie THEN 'same'
            ELSE 'update' END AS action
FROM rows r FULL OUTER JOIN meter_state t ON r.num_pce = t.num_pce
