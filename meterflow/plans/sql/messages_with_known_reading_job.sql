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
), known AS (
    SELECT num_pce, CAST(revision AT TIME ZONE 'UTC' AS TIMESTAMP) AS revised, arf_type_releve AS a, date_debut_consommation AS s,
           date_fin_consommation AS e, volume_brut AS v, volume_converti AS c, energie AS g
    FROM n WHERE num_pce <> '' AND revision IS NOT NULL
), best AS (
    SELECT t.num_pce, t.revised AS since, k.* EXCLUDE (num_pce, revised)
    FROM (SELECT DISTINCT num_pce, revised FROM known) t JOIN known k ON k.num_pce = t.num_pce AND k.revised <= t.revised
    QUALIFY row_number() OVER (
        PARTITION BY t.num_pce, t.revised
        ORDER BY s DESC NULLS LAST, k.revised DESC, a DESC NULLS LAST, e DESC NULLS LAST, v DESC NULLS LAST, c DESC NULLS LAST, g DESC NULLS LAST) = 1
), changes AS (
    SELECT *, row(a, s, e, v, c, g) IS DISTINCT FROM (lag(row(a, s, e, v, c, g)) OVER (PARTITION BY num_pce ORDER BY since)) AS changed FROM best
), versions AS (
    SELECT num_pce, since AS valid_from, lead(since) OVER (PARTITION BY num_pce ORDER BY since) AS valid_to, a AS arf_type_releve,
           s AS date_debut_consommation, e AS date_fin_consommation, v AS volume_brut, c AS volume_converti, g AS energie
    FROM changes WHERE changed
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
)
SELECT topic, partition_no, msg_offset, msg_time, d.num_pce, d.date_debut_consommation, d.date_fin_consommation, d.volume_brut,
       k.valid_from AS known_since, k.date_debut_consommation AS known_start, k.date_fin_consommation AS known_end, k.volume_brut AS known_volume_brut
FROM decoded d LEFT JOIN versions k
  ON k.num_pce = d.num_pce AND k.valid_from <= d.msg_time AND (k.valid_to > d.msg_time OR k.valid_to IS NULL)
WHERE d.num_pce <> ''
