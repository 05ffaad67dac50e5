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
), latest AS (
    SELECT * EXCLUDE (revision) FROM n
    QUALIFY row_number() OVER (
        PARTITION BY num_pce, date_debut_consommation, date_fin_consommation
        ORDER BY revision DESC NULLS LAST,
                 arf_type_releve DESC NULLS LAST, date_fin_consommation DESC NULLS LAST, journee_gaziere DESC NULLS LAST,
                 coef_pta DESC NULLS LAST, valeur_pcs DESC NULLS LAST, coef_conversion DESC NULLS LAST,
                 volume_converti DESC NULLS LAST, flag_retour_zero DESC NULLS LAST, volume_brut DESC NULLS LAST,
                 energie DESC NULLS LAST, statut_conso DESC NULLS LAST, date_derniere_modif_mesure DESC NULLS LAST) = 1
), rated AS (
    SELECT num_pce, date_debut_consommation, date_fin_consommation, volume_brut,
           CAST(volume_brut AS DOUBLE) * 8.64e10 / (epoch_us(date_fin_consommation) - epoch_us(date_debut_consommation)) AS daily_rate
    FROM latest
    WHERE num_pce <> '' AND volume_brut IS NOT NULL AND date_fin_consommation > date_debut_consommation
), sums AS (
    SELECT num_pce, month(date_debut_consommation) AS month, sum(CAST(volume_brut AS DOUBLE)) AS volume,
           sum((epoch_us(date_fin_consommation) - epoch_us(date_debut_consommation)) / 3.6e9) AS hours
    FROM rated GROUP BY ALL
), overall AS (
    SELECT num_pce, sum(volume) / sum(hours) AS rate FROM sums GROUP BY num_pce
), ahead AS (
    SELECT num_pce, date_debut_consommation AS gap_end,
           max(date_fin_consommation) OVER (PARTITION BY num_pce ORDER BY date_debut_consommation
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM n
    WHERE num_pce <> '' AND date_fin_consommation > date_debut_consommation
), parts AS (
    SELECT num_pce, gap_start, gap_end, unnest(generate_series(date_trunc('month', gap_start), gap_end, INTERVAL 1 MONTH))::TIMESTAMP AS since
    FROM ahead WHERE gap_end > gap_start
)
SELECT p.num_pce, gap_start, gap_end,
       sum((epoch_us(least(gap_end, since + INTERVAL 1 MONTH)) - epoch_us(greatest(gap_start, since))) / 3.6e9
           * coalesce(s.volume / s.hours, o.rate)) AS estimated_volume
FROM parts p LEFT JOIN overall o ON o.num_pce = p.num_pce LEFT JOIN sums s ON s.num_pce = p.num_pce AND s.month = month(since)
GROUP BY ALL
