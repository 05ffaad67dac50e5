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
), rec AS (
    SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM reading_events
), txt AS (
    SELECT *, try(decode(msg_value)) AS text FROM rec
), docs AS (
    SELECT *, CASE WHEN json_valid(text) AND json_type(try(text::JSON)) = 'OBJECT' THEN try(text::JSON) END AS doc FROM txt
), decoded AS (
    SELECT topic, partition_no, msg_offset, msg_time, msg_key, msg_value, text, doc,
           CASE WHEN json_type(doc, '$.num_pce') = 'VARCHAR' THEN json_extract_string(doc, '$.num_pce') END AS num_pce,
           CASE WHEN json_type(doc, '$.arf_type_releve') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.arf_type_releve') AS DOUBLE) END AS arf_type_releve,
           CASE WHEN json_type(doc, '$.date_debut_consommation') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.date_debut_consommation'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(json_extract_string(doc, '$.date_debut_consommation'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS date_debut_consommation,
           CASE WHEN json_type(doc, '$.date_fin_consommation') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.date_fin_consommation'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(json_extract_string(doc, '$.date_fin_consommation'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS date_fin_consommation,
           CASE WHEN json_type(doc, '$.volume_brut') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.volume_brut') AS DOUBLE) END AS volume_brut,
           CASE WHEN json_type(doc, '$.volume_converti') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.volume_converti') AS DOUBLE) END AS volume_converti,
           CASE WHEN json_type(doc, '$.energie') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.energie') AS DOUBLE) END AS energie
    FROM docs
), sent AS (
    SELECT num_pce, date_debut_consommation, date_fin_consommation,
           try_cast(CAST(volume_brut AS VARCHAR) AS DECIMAL(10, 2)) AS volume_brut,
           try_cast(CAST(volume_converti AS VARCHAR) AS DECIMAL(10, 2)) AS volume_converti,
           try_cast(CAST(energie AS VARCHAR) AS DECIMAL(10, 2)) AS energie
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY num_pce, date_debut_consommation, date_fin_consommation
                               ORDER BY msg_time DESC, topic DESC, partition_no DESC, msg_offset DESC) = 1
), export_side AS (
    SELECT * FROM latest
    WHERE num_pce <> '' AND date_debut_consommation IS NOT NULL AND date_fin_consommation IS NOT NULL
), message_side AS (
    SELECT * FROM sent
    WHERE num_pce <> '' AND date_debut_consommation IS NOT NULL AND date_fin_consommation IS NOT NULL
)
SELECT num_pce, date_debut_consommation, date_fin_consommation,
       CASE WHEN m.num_pce IS NULL THEN 'export_only'
            WHEN e.num_pce IS NULL THEN 'message_only'
            WHEN e.volume_brut IS NOT DISTINCT FROM m.volume_brut
             AND e.volume_converti IS NOT DISTINCT FROM m.volume_converti
             AND e.energie IS NOT DISTINCT FROM m.energie THEN 'same'
            ELSE 'different' END AS status,
       e.volume_brut AS export_volume_brut, e.volume_converti AS export_volume_converti, e.energie AS export_energie,
       m.volume_brut AS message_volume_brut, m.volume_converti AS message_volume_converti, m.energie AS message_energie
FROM export_side e FULL JOIN message_side m USING (num_pce, date_debut_consommation, date_fin_consommation)
