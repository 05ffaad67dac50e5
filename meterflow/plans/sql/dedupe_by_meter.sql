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
)
SELECT * EXCLUDE (revision) FROM n
QUALIFY row_number() OVER (
    PARTITION BY num_pce
    ORDER BY date_debut_consommation DESC NULLS LAST, revision DESC NULLS LAST,
             arf_type_releve DESC NULLS LAST, date_fin_consommation DESC NULLS LAST, journee_gaziere DESC NULLS LAST,
             coef_pta DESC NULLS LAST, valeur_pcs DESC NULLS LAST, coef_conversion DESC NULLS LAST,
             volume_converti DESC NULLS LAST, flag_retour_zero DESC NULLS LAST, volume_brut DESC NULLS LAST,
             energie DESC NULLS LAST, statut_conso DESC NULLS LAST, date_derniere_modif_mesure DESC NULLS LAST) = 1
