WITH rec AS (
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
, assessed AS (
    SELECT *,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN doc IS NULL THEN 'not_json'
                WHEN num_pce IS NULL OR num_pce = '' THEN 'no_meter'
                WHEN (json_type(doc, '$.arf_type_releve') NOT IN ('NULL') AND arf_type_releve IS NULL)
                  OR (json_type(doc, '$.volume_brut') NOT IN ('NULL') AND volume_brut IS NULL)
                  OR (json_type(doc, '$.volume_converti') NOT IN ('NULL') AND volume_converti IS NULL)
                  OR (json_type(doc, '$.energie') NOT IN ('NULL') AND energie IS NULL)
                  OR (json_type(doc, '$.date_debut_consommation') NOT IN ('NULL') AND date_debut_consommation IS NULL)
                  OR (json_type(doc, '$.date_fin_consommation') NOT IN ('NULL') AND date_fin_consommation IS NULL) THEN 'bad_field'
           END AS reason
    FROM decoded
)
SELECT topic, partition_no, msg_offset, reason,
       CASE WHEN reason IS NULL THEN num_pce END AS num_pce,
       CASE WHEN reason IS NULL THEN arf_type_releve END AS arf_type_releve,
       CASE WHEN reason IS NULL THEN date_debut_consommation END AS date_debut_consommation,
       CASE WHEN reason IS NULL THEN date_fin_consommation END AS date_fin_consommation,
       CASE WHEN reason IS NULL THEN volume_brut END AS volume_brut,
       CASE WHEN reason IS NULL THEN volume_converti END AS volume_converti,
       CASE WHEN reason IS NULL THEN energie END AS energie
FROM assessed
