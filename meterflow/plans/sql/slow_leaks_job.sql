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
), quartiles AS (
    SELECT num_pce, quantile_cont(daily_rate, 0.25) AS q1, quantile_cont(daily_rate, 0.75) AS q3 FROM rated GROUP BY num_pce
), steps AS (
    SELECT r.num_pce, date_debut_consommation AS s, date_fin_consommation AS e,
           least((daily_rate - 24 * m.volume / m.hours) / (q3 - q1), 2) - 0.25 AS step
    FROM rated r JOIN quartiles q ON q.num_pce = r.num_pce AND q3 > q1
    JOIN sums m ON m.num_pce = r.num_pce AND m.month = month(date_debut_consommation)
), summed AS (
    SELECT *, sum(step) OVER (PARTITION BY num_pce ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS total FROM steps
), scored AS (
    SELECT num_pce, s, e, round(total - least(0, min(total) OVER (PARTITION BY num_pce ORDER BY s, e ROWS UNBOUNDED PRECEDING)), 6) AS score
    FROM summed
), rises AS (
    SELECT *, count(*) FILTER (score <= 0) OVER (PARTITION BY num_pce ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS rise FROM scored
)
SELECT num_pce, min(s) AS rise_start, arg_min(e, (s, e)) FILTER (score > 4) AS detected_at, arg_max(e, (s, e)) AS rise_end, max(score) AS peak_score
FROM rises WHERE score > 0 GROUP BY num_pce, rise HAVING max(score) > 4
