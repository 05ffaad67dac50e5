WITH n AS (
    SELECT num_pce, arf_type_releve,
           coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                    try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP) AS date_debut_consommation,
           coalesce(try_strptime(date_fin_consommation, '%d/%m/%Y %H:%M'),
                    try_strptime(date_fin_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')::TIMESTAMP) AS date_fin_consommation,
           journee_gaziere, coef_pta, valeur_pcs, coef_conversion,
           try_cast(CAST(volume_converti AS VARCHAR) AS DECIMAL(10, 2)) AS volume_converti,
           flag_retour_zero,
           try_cast(CAST(volume_brut AS VARCHAR) AS DECIMAL(10, 2)) AS volume_brut,
           try_cast(CAST(energie AS VARCHAR) AS DECIMAL(10, 2)) AS energie,
           statut_conso, date_derniere_modif_mesure,
           try_strptime(date_derniere_modif_mesure, '%Y-%m-%dT%H:%M:%S.%g%z') AS revision
    FROM meter_readings
), ahead AS (
    SELECT num_pce, date_debut_consommation AS gap_end,
           max(date_fin_consommation) OVER (PARTITION BY num_pce ORDER BY date_debut_consommation
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM n
    WHERE num_pce <> '' AND date_fin_consommation > date_debut_consommation
)
SELECT num_pce, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS hours
FROM ahead WHERE gap_end > gap_start
