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
, rows AS (
    SELECT num_pce AS pce, time_bucket(INTERVAL 1 DAY, date_debut_consommation, TIMESTAMP '1970-01-01') AS day,
           volume_brut + volume_converti AS value
    FROM decoded WHERE num_pce IS NOT NULL AND date_debut_consommation IS NOT NULL
)
SELECT strftime(day, '%Y-%m-%d %H:%M:%S') || ' - ' || strftime(day + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS interval_timestamp,
       pce, sum(value) AS total_volume
FROM rows GROUP BY day, pce
