SELECT num_pce, arf_type_releve,
       coalesce(try_strptime(date_debut_consommation, '%d/%m/%Y %H:%M'),
                try_strptime(date_debut_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')) AS date_debut_consommation,
       coalesce(try_strptime(date_fin_consommation, '%d/%m/%Y %H:%M'),
                try_strptime(date_fin_consommation, '%Y-%m-%dT%H:%M:%S.%g%z')) AS date_fin_consommation,
       journee_gaziere, coef_pta, valeur_pcs, coef_conversion,
       try_cast(CAST(volume_converti AS VARCHAR) AS DECIMAL(10, 2)) AS volume_converti,
       flag_retour_zero,
       try_cast(CAST(volume_brut AS VARCHAR) AS DECIMAL(10, 2)) AS volume_brut,
       try_cast(CAST(energie AS VARCHAR) AS DECIMAL(10, 2)) AS energie,
       statut_conso, date_derniere_modif_mesure
FROM meter_readings
